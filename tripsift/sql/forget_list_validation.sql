SELECT raw_taxi_id,
       CASE WHEN raw_taxi_id IS NULL THEN 'null' WHEN taxi_id IS NOT NULL THEN 'valid' ELSE 'malformed' END AS status,
       taxi_id, count(*) AS entries
FROM fl_parsed GROUP BY raw_taxi_id, taxi_id
