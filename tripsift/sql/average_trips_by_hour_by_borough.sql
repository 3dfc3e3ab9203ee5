SELECT borough, hour_of_day,
       CAST((2 * CAST(sum(n) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS average_trips
FROM (
    SELECT pickup_borough AS borough, CAST(tpep_pickup_datetime AS DATE) AS d,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS n
    FROM pl WHERE pickup_borough IS NOT NULL GROUP BY 1, 2, 3
) GROUP BY 1, 2
