, d AS (
    SELECT pickup_borough AS borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
           date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS micros
    FROM pl WHERE pickup_borough IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT borough, hour, count(*) AS number_of_trips,
       CAST((2 * CAST(sum(micros) AS HUGEINT) * 100 + count(*) * 60000000) // (2 * count(*) * 60000000) AS DOUBLE) / 100 AS average_minutes
FROM d GROUP BY 1, 2
