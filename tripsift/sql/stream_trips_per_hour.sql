SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
       date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       count(*) AS number_of_trips
FROM sel GROUP BY 1, 2
