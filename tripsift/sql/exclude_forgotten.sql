SELECT t.* FROM trips t WHERE NOT EXISTS (SELECT 1 FROM fl WHERE fl.taxi_id = t.taxi_id)
