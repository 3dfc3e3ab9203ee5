SELECT taxi_id FROM fl
