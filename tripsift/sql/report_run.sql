SELECT 'fare_by_distance' AS report, (SELECT count(*) FROM fares) AS row_count
UNION ALL SELECT 'pickups_by_zone', (SELECT count(DISTINCT pickup_zone) FROM pl)
UNION ALL SELECT 'pickups_by_borough', (SELECT count(DISTINCT pickup_borough) FROM pl)
UNION ALL SELECT 'dropoff_stats_by_zone', (SELECT count(DISTINCT dropoff_zone) FROM dl)
UNION ALL SELECT 'dropoff_stats_by_borough', (SELECT count(DISTINCT dropoff_borough) FROM dl)
UNION ALL SELECT 'top_destinations', (
    SELECT count(*) FROM (
        SELECT rank() OVER (PARTITION BY pickup_zone ORDER BY number_of_dropoffs DESC) AS rnk FROM routes
    ) WHERE rnk <= 5)
