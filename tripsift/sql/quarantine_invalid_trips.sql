SELECT * FROM (
    SELECT t.*, CASE
        WHEN trip_distance IS NULL THEN 'null_distance'
        WHEN NOT isfinite(trip_distance) THEN 'not_finite_distance'
        WHEN trip_distance <= 0 THEN 'non_positive_distance'
        WHEN NOT (tpep_pickup_datetime >= TIMESTAMP '2015-01-15 00:00:00'
                  AND tpep_pickup_datetime < TIMESTAMP '2015-02-16 00:00:00') THEN 'outside_window'
        END AS reason
    FROM trips t
) WHERE reason IS NOT NULL
