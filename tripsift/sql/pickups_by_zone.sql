SELECT pickup_zone AS zone, count(*) AS number_of_pickups FROM pl WHERE pickup_zone IS NOT NULL GROUP BY 1
