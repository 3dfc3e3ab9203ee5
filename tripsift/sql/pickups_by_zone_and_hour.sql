SELECT pickup_zone AS zone, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS number_of_pickups
FROM pl WHERE pickup_zone IS NOT NULL GROUP BY 1, 2
