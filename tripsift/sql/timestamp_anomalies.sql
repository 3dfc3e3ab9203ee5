SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, count(*) AS number_of_trips,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
       count(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS zero_duration
FROM trips GROUP BY 1
