, cells AS (SELECT h3_index, count(*) AS n FROM z GROUP BY 1)
SELECT 'trips' AS input, 'bad_distance' AS issue,
       (SELECT count(*) FROM trips WHERE trip_distance IS NULL OR NOT (trip_distance > 0 AND isfinite(trip_distance))) AS row_count
UNION ALL SELECT 'trips', 'missing_pickup_cell', (SELECT count(*) FROM trips WHERE pickup_h3_index IS NULL OR pickup_h3_index = '')
UNION ALL SELECT 'trips', 'missing_dropoff_cell', (SELECT count(*) FROM trips WHERE dropoff_h3_index IS NULL OR dropoff_h3_index = '')
UNION ALL SELECT 'trips', 'null_taxi_id', (SELECT count(*) FROM trips WHERE taxi_id IS NULL)
UNION ALL SELECT 'trips', 'repeated_row', (SELECT count(*) FROM trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips))
UNION ALL SELECT 'zones', 'malformed_cell', (SELECT count(*) FROM z WHERE h3_index IS NULL)
UNION ALL SELECT 'zones', 'repeated_cell', (SELECT coalesce(sum(n), 0) FROM cells WHERE h3_index IS NOT NULL AND n > 1)
UNION ALL SELECT 'forget_list', 'malformed_entry', (SELECT count(*) FROM fl_parsed WHERE raw_taxi_id IS NOT NULL AND taxi_id IS NULL)
UNION ALL SELECT 'forget_list', 'null_entry', (SELECT count(*) FROM fl_parsed WHERE raw_taxi_id IS NULL)
