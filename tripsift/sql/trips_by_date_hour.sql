SELECT pickup_date, hour, number_of_trips FROM by_date_hour
