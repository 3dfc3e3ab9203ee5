, flagged AS (
    SELECT CASE
        WHEN trip_distance IS NULL OR NOT (trip_distance > 0 AND isfinite(trip_distance)) THEN 'bad_distance'
        WHEN NOT (tpep_pickup_datetime >= TIMESTAMP '2015-01-15 00:00:00'
                  AND tpep_pickup_datetime < TIMESTAMP '2015-02-16 00:00:00') THEN 'outside_window'
        WHEN EXISTS (SELECT 1 FROM fl WHERE fl.taxi_id = t.taxi_id) THEN 'forgotten_taxi'
        ELSE 'selected' END AS reason
    FROM trips t
),
reasons AS (SELECT * FROM (VALUES ('bad_distance'), ('outside_window'), ('forgotten_taxi'), ('selected')) v(reason))
SELECT r.reason, count(f.reason) AS row_count FROM reasons r LEFT JOIN flagged f ON f.reason = r.reason GROUP BY 1
