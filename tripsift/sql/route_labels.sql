SELECT pickup_zone, dropoff_zone, pickup_zone || '-' || dropoff_zone AS route_label, number_of_dropoffs FROM routes
