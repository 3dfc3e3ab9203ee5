, t AS (SELECT DISTINCT * EXCLUDE (pickup_borough, dropoff_borough) FROM loc),
g AS (
    SELECT pickup_zone, dropoff_zone, tpep_pickup_datetime AS s,
           lag(tpep_pickup_datetime) OVER (PARTITION BY pickup_zone, dropoff_zone ORDER BY tpep_pickup_datetime) AS before FROM t
),
m AS (
    SELECT *, sum(CASE WHEN before IS NULL OR s > before + INTERVAL 5 MINUTES THEN 1 ELSE 0 END)
                  OVER (PARTITION BY pickup_zone, dropoff_zone ORDER BY s ROWS UNBOUNDED PRECEDING) AS series FROM g
),
n AS (SELECT pickup_zone, dropoff_zone, count(*) AS trips FROM m GROUP BY pickup_zone, dropoff_zone, series)
SELECT pickup_zone, dropoff_zone, sum(trips) AS number_of_trips, sum(trips // 2) AS shared_rides FROM n GROUP BY 1, 2
