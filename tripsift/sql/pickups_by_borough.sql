SELECT pickup_borough AS borough, count(*) AS number_of_pickups FROM pl WHERE pickup_borough IS NOT NULL GROUP BY 1
