, ends AS (
    SELECT 'pickup' AS "end", pickup_h3_index AS cell FROM sel
    UNION ALL SELECT 'dropoff', dropoff_h3_index FROM sel
)
SELECT "end", cell, count(*) AS number_of_trips FROM ends
WHERE cell IS NOT NULL AND cell <> '' AND cell NOT IN (SELECT h3_index FROM zk)
GROUP BY 1, 2
