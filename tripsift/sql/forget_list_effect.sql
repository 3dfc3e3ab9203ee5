SELECT fl.taxi_id, count(w.taxi_id) AS trips_removed FROM fl LEFT JOIN win w ON w.taxi_id = fl.taxi_id GROUP BY 1
