SELECT pickup_zone, dropoff_zone, number_of_dropoffs FROM routes
