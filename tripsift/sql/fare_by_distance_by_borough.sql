SELECT pickup_borough AS borough, CAST(round(trip_distance) AS BIGINT) AS trip_distance,
       CASE WHEN count(total_amount) > 0 THEN sign(sum(CAST(round(total_amount * 100) AS BIGINT))) * CAST((2 * abs(CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS HUGEINT)) + count(total_amount)) // (2 * count(total_amount)) AS DOUBLE) / 100 END AS average_total_fare,
       count(*) AS number_of_trips
FROM loc GROUP BY 1, 2
