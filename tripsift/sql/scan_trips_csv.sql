SELECT * REPLACE (
    nullif(store_and_forward, '') AS store_and_forward,
    nullif(pickup_h3_index, '') AS pickup_h3_index,
    nullif(dropoff_h3_index, '') AS dropoff_h3_index,
    nullif(pickup_zone, '') AS pickup_zone,
    nullif(pickup_borough, '') AS pickup_borough,
    nullif(dropoff_zone, '') AS dropoff_zone,
    nullif(dropoff_borough, '') AS dropoff_borough
) FROM bl
