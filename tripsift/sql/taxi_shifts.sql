, t AS (
    SELECT taxi_id, tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e, CAST(round(total_amount * 100) AS BIGINT) AS cents
    FROM sel WHERE taxi_id IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime
),
r AS (
    SELECT *, max(e) OVER (PARTITION BY taxi_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM t
),
m AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR s > reach + INTERVAL 4 HOURS THEN 1 ELSE 0 END)
                  OVER (PARTITION BY taxi_id ORDER BY s, e RANGE UNBOUNDED PRECEDING) AS shift,
           greatest(0, epoch_us(e) - epoch_us(greatest(s, coalesce(reach, s)))) AS busy
    FROM r
)
SELECT taxi_id, min(s) AS shift_start, max(e) AS shift_end, count(*) AS number_of_trips,
       CAST(sum(cents) AS DOUBLE) / 100 AS total_amount, CAST(sum(busy) AS DOUBLE) / 60000000 AS busy_minutes
FROM m GROUP BY taxi_id, shift
