, t AS (
    SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM trips)
    WHERE taxi_id IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
),
n AS (
    SELECT a.id, count(*) AS overlaps FROM t a JOIN t b ON a.taxi_id = b.taxi_id AND a.id <> b.id
     AND a.tpep_pickup_datetime < b.tpep_dropoff_datetime AND b.tpep_pickup_datetime < a.tpep_dropoff_datetime
    GROUP BY a.id
)
SELECT t.* EXCLUDE (id), n.overlaps FROM t JOIN n ON n.id = t.id
