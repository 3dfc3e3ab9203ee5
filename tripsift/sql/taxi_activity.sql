SELECT taxi_id, count(*) AS number_of_trips,
       CAST(sum(CAST(round(trip_distance * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_distance,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_amount,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM sel WHERE taxi_id IS NOT NULL GROUP BY 1
