-- recursive
, d AS (SELECT trip_distance AS x FROM loc),
trim_rounds(rounds, bound, cap, n, prev_n) AS (
    SELECT 0, CAST('infinity' AS DOUBLE), CAST(NULL AS DOUBLE), (SELECT count(*) FROM d), CAST(-1 AS BIGINT)
    UNION ALL
    SELECT r.rounds + 1, least(r.bound, s.cap), s.cap,
           (SELECT count(*) FROM d WHERE x <= least(r.bound, s.cap)), r.n
    FROM trim_rounds r,
         LATERAL (SELECT avg(x) + 3 * stddev_pop(x) AS cap FROM d WHERE x <= r.bound) s
    WHERE r.n <> r.prev_n AND r.n > 0
),
last_cap AS (SELECT cap FROM trim_rounds WHERE rounds > 0 ORDER BY rounds DESC LIMIT 1)
SELECT CAST(round(trip_distance) AS BIGINT) AS trip_distance,
       CASE WHEN count(total_amount) > 0 THEN
           sign(sum(CAST(round(total_amount * 100) AS BIGINT)))
           * CAST((2 * abs(CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS HUGEINT)) + count(total_amount))
                  // (2 * count(total_amount)) AS DOUBLE) / 100
       END AS average_total_fare,
       count(*) AS number_of_trips
FROM loc WHERE trip_distance <= (SELECT cap FROM last_cap)
GROUP BY 1 ORDER BY 1
