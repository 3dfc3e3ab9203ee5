, r0 AS (
    SELECT pickup_zone, pickup_borough, dropoff_zone, dropoff_borough, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, taxi_id, CAST(round(total_amount * 100) AS BIGINT) AS cents
    FROM loc
),
g1 AS (SELECT *, (SELECT count(DISTINCT x.taxi_id) FROM r0 x WHERE x.pickup_zone = r0.pickup_zone AND x.pickup_borough = r0.pickup_borough
              AND x.dropoff_zone = r0.dropoff_zone AND x.dropoff_borough = r0.dropoff_borough
              AND x.pickup_date = r0.pickup_date AND x.hour = r0.hour) >= 5 AS published FROM r0),
r1 AS (SELECT * EXCLUDE (published, hour) FROM g1 WHERE NOT published),
g2 AS (SELECT *, (SELECT count(DISTINCT x.taxi_id) FROM r1 x WHERE x.pickup_zone = r1.pickup_zone AND x.pickup_borough = r1.pickup_borough
              AND x.dropoff_zone = r1.dropoff_zone AND x.dropoff_borough = r1.dropoff_borough
              AND x.pickup_date = r1.pickup_date) >= 5 AS published FROM r1),
r2 AS (SELECT * EXCLUDE (published, pickup_zone, dropoff_zone) FROM g2 WHERE NOT published),
g3 AS (SELECT *, (SELECT count(DISTINCT x.taxi_id) FROM r2 x WHERE x.pickup_borough = r2.pickup_borough
              AND x.dropoff_borough = r2.dropoff_borough AND x.pickup_date = r2.pickup_date) >= 5 AS published FROM r2),
p AS (
    SELECT * EXCLUDE (published, taxi_id) FROM g1 WHERE published
    UNION ALL BY NAME SELECT * EXCLUDE (published, taxi_id) FROM g2 WHERE published
    UNION ALL BY NAME SELECT * EXCLUDE (published, taxi_id) FROM g3 WHERE published
)
SELECT pickup_zone, pickup_borough, dropoff_zone, dropoff_borough, pickup_date, hour, count(*) AS number_of_trips,
       CASE WHEN count(cents) > 0 THEN sign(sum(cents))
           * CAST((2 * abs(CAST(sum(cents) AS HUGEINT)) + count(cents)) // (2 * count(cents)) AS DOUBLE) / 100 END AS average_total_fare
FROM p GROUP BY ALL
