SELECT 'pickups_zone_vs_borough' AS "check",
       (SELECT count(*) FROM pl WHERE pickup_zone IS NOT NULL) AS left_total,
       (SELECT count(*) FROM pl WHERE pickup_borough IS NOT NULL) AS right_total,
       (SELECT count(*) FROM pl WHERE pickup_zone IS NOT NULL) = (SELECT count(*) FROM pl WHERE pickup_borough IS NOT NULL) AS agrees
UNION ALL
SELECT 'dropoffs_zone_vs_borough',
       (SELECT count(*) FROM dl WHERE dropoff_zone IS NOT NULL),
       (SELECT count(*) FROM dl WHERE dropoff_borough IS NOT NULL),
       (SELECT count(*) FROM dl WHERE dropoff_zone IS NOT NULL) = (SELECT count(*) FROM dl WHERE dropoff_borough IS NOT NULL)
UNION ALL
SELECT 'fare_bins_vs_located', (SELECT coalesce(sum(number_of_trips), 0) FROM fares), (SELECT count(*) FROM loc),
       (SELECT coalesce(sum(number_of_trips), 0) FROM fares) = (SELECT count(*) FROM loc)
