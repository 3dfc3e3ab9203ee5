, t AS (SELECT DISTINCT * FROM sel WHERE taxi_id IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
n AS (
    SELECT a.*, (SELECT min(b.tpep_pickup_datetime) FROM t b
                 WHERE b.taxi_id = a.taxi_id AND b.tpep_pickup_datetime >= a.tpep_dropoff_datetime) AS next
    FROM t a
)
SELECT zd.zone AS dropoff_zone, zp.zone AS next_pickup_zone, count(*) AS empty_runs,
       sum(epoch_us(n.next) - epoch_us(n.tpep_dropoff_datetime)) / count(*) / 60000000 AS average_wait_minutes
FROM n JOIN t ON t.taxi_id = n.taxi_id AND t.tpep_pickup_datetime = n.next
JOIN zk zd ON zd.h3_index = n.dropoff_h3_index
JOIN zk zp ON zp.h3_index = t.pickup_h3_index
WHERE n.next <= n.tpep_dropoff_datetime + INTERVAL 4 HOURS AND zd.zone IS NOT NULL AND zp.zone IS NOT NULL
GROUP BY 1, 2
