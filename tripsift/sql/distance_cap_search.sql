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
last_round AS (SELECT * FROM trim_rounds WHERE rounds > 0 ORDER BY rounds DESC LIMIT 1)
SELECT cap, CAST(rounds AS INTEGER) AS rounds, n AS kept_trips, (SELECT count(*) FROM d) - n AS dropped_trips
FROM last_round
