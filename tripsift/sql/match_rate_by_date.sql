, flagged AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           pickup_h3_index IN (SELECT h3_index FROM zk) AS pm,
           dropoff_h3_index IN (SELECT h3_index FROM zk) AS dm
    FROM sel
)
SELECT pickup_date, count(*) AS number_of_trips,
       count(*) FILTER (WHERE pm) AS pickup_matched,
       count(*) FILTER (WHERE dm) AS dropoff_matched,
       count(*) FILTER (WHERE pm AND dm) AS both_matched
FROM flagged GROUP BY 1
