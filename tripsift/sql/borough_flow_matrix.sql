SELECT pickup_borough, dropoff_borough, count(*) AS number_of_trips,
       CASE WHEN count(total_amount) > 0 THEN sign(sum(CAST(round(total_amount * 100) AS BIGINT))) * CAST((2 * abs(CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS HUGEINT)) + count(total_amount)) // (2 * count(total_amount)) AS DOUBLE) / 100 END AS average_total_fare,
       CASE WHEN count(trip_distance) > 0 THEN sign(sum(CAST(round(trip_distance * 100) AS BIGINT))) * CAST((2 * abs(CAST(sum(CAST(round(trip_distance * 100) AS BIGINT)) AS HUGEINT)) + count(trip_distance)) // (2 * count(trip_distance)) AS DOUBLE) / 100 END AS average_trip_distance
FROM bl WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL GROUP BY 1, 2
