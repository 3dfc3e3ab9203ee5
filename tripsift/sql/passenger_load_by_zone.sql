SELECT pickup_zone AS zone, count(*) AS number_of_trips,
       count(*) FILTER (WHERE passenger_count = 0) AS zero_passenger_trips,
       count(*) FILTER (WHERE passenger_count IS NULL) AS unknown_passenger_trips,
       CASE WHEN count(*) FILTER (WHERE passenger_count > 0) > 0 THEN
           CAST((2 * CAST(sum(passenger_count) FILTER (WHERE passenger_count > 0) AS HUGEINT) * 100
                 + count(*) FILTER (WHERE passenger_count > 0))
                // (2 * count(*) FILTER (WHERE passenger_count > 0)) AS DOUBLE) / 100
       END AS average_passengers
FROM pl WHERE pickup_zone IS NOT NULL GROUP BY 1
