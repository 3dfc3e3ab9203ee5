SELECT 'pickup_labelled' AS "table", (SELECT count(*) FROM pl) AS row_count
UNION ALL SELECT 'dropoff_labelled', (SELECT count(*) FROM dl)
UNION ALL SELECT 'both_labelled', (SELECT count(*) FROM bl)
