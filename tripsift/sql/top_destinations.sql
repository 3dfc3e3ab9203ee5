SELECT pickup_zone, dropoff_zone, number_of_dropoffs, rnk AS rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY pickup_zone ORDER BY number_of_dropoffs DESC) AS INTEGER) AS rnk
    FROM routes
) WHERE rnk <= 5
