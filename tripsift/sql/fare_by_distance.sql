SELECT trip_distance, average_total_fare, number_of_trips FROM fares ORDER BY trip_distance
