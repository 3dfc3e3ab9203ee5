SELECT borough, zone, number_of_pickups, rnk AS rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY borough ORDER BY number_of_pickups DESC) AS INTEGER) AS rnk
    FROM (
        SELECT pickup_borough AS borough, pickup_zone AS zone, count(*) AS number_of_pickups
        FROM pl WHERE pickup_zone IS NOT NULL AND pickup_borough IS NOT NULL GROUP BY 1, 2
    )
) WHERE rnk <= 3
