, lab AS (SELECT DISTINCT h3_index, zone, borough FROM zk WHERE zone IS NOT NULL AND borough IS NOT NULL),
ends AS (
    SELECT *, 'pickup' AS "end", pickup_h3_index AS cell, pickup_latitude AS lat, pickup_longitude AS lon FROM sel
    UNION ALL SELECT *, 'dropoff', dropoff_h3_index, dropoff_latitude, dropoff_longitude FROM sel
),
placed AS (
    SELECT *, coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0), false) AS has_position FROM ends
),
un AS (SELECT row_number() OVER () AS id, * FROM placed WHERE NOT EXISTS (SELECT 1 FROM lab WHERE lab.h3_index = cell)),
pts AS (SELECT DISTINCT lat, lon, lab.zone, lab.borough FROM placed JOIN lab ON lab.h3_index = cell WHERE has_position),
near AS (
    SELECT un.id, pts.zone, pts.borough,
           2 * 6371000 * asin(sqrt(sin(radians(pts.lat - un.lat) / 2) ** 2
               + cos(radians(un.lat)) * cos(radians(pts.lat)) * sin(radians(pts.lon - un.lon) / 2) ** 2)) AS distance_m
    FROM un JOIN pts ON un.has_position AND abs(pts.lat - un.lat) < 0.01
),
best AS (
    SELECT DISTINCT ON (id) id, zone, borough, distance_m FROM near WHERE distance_m <= 250 ORDER BY id, distance_m, zone, borough
)
SELECT un.* EXCLUDE (id, cell, lat, lon, has_position), best.zone, best.borough, best.distance_m
FROM un LEFT JOIN best ON best.id = un.id
