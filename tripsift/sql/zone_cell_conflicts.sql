SELECT h3_index, count(*) AS row_count, count(DISTINCT struct_pack(zone := zone, borough := borough, location_id := location_id)) AS label_count,
       count(DISTINCT struct_pack(zone := zone, borough := borough, location_id := location_id)) > 1 AS conflicting
FROM zk GROUP BY 1 HAVING count(*) >= 2
