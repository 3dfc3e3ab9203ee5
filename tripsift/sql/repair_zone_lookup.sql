, r AS (
    SELECT h3_index, regexp_replace(zone, '^\s+|\s+$', '', 'g') AS zone,
           regexp_replace(borough, '^\s+|\s+$', '', 'g') AS borough, location_id FROM z
),
zone_names AS (
    SELECT DISTINCT ON (lower(zone)) lower(zone) AS k, zone FROM (SELECT zone, count(*) AS n FROM r GROUP BY zone)
    ORDER BY lower(zone), n DESC, zone
),
borough_names AS (
    SELECT DISTINCT ON (lower(borough)) lower(borough) AS k, borough FROM (SELECT borough, count(*) AS n FROM r GROUP BY borough)
    ORDER BY lower(borough), n DESC, borough
),
cells AS (
    SELECT h3_index, max(lower(zone)) AS zone, max(lower(borough)) AS borough, max(location_id) AS location_id
    FROM r WHERE h3_index IS NOT NULL GROUP BY h3_index
    HAVING count(DISTINCT lower(zone)) < 2 AND count(DISTINCT lower(borough)) < 2 AND count(DISTINCT location_id) < 2
)
SELECT c.h3_index, zn.zone, bn.borough, c.location_id
FROM cells c LEFT JOIN zone_names zn ON zn.k = c.zone LEFT JOIN borough_names bn ON bn.k = c.borough
