SELECT 'trips' AS stage, (SELECT count(*) FROM trips) AS row_count
UNION ALL SELECT 'valid', (SELECT count(*) FROM valid)
UNION ALL SELECT 'in_window', (SELECT count(*) FROM win)
UNION ALL SELECT 'selected', (SELECT count(*) FROM sel)
UNION ALL SELECT 'pickup_labelled', (SELECT count(*) FROM pl)
UNION ALL SELECT 'dropoff_labelled', (SELECT count(*) FROM dl)
UNION ALL SELECT 'both_labelled', (SELECT count(*) FROM bl)
