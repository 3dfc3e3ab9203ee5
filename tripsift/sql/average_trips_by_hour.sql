SELECT hour AS hour_of_day,
       CAST((2 * CAST(sum(number_of_trips) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS average_trips
FROM by_date_hour GROUP BY 1 ORDER BY 1
