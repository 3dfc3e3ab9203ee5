, c AS (
    SELECT CAST(floor(pickup_longitude * 100) AS INTEGER) AS x, CAST(floor(pickup_latitude * 100) AS INTEGER) AS y,
           CAST(tpep_pickup_datetime AS DATE) AS d, count(*) AS n
    FROM sel WHERE pickup_latitude BETWEEN -90 AND 90 AND pickup_longitude BETWEEN -180 AND 180
               AND NOT (pickup_latitude = 0 AND pickup_longitude = 0) GROUP BY ALL
),
e AS (
    SELECT min(x) AS x1, max(x) AS x2, min(y) AS y1, max(y) AS y2, min(d) AS d1, max(d) AS d2, sum(n) AS total, sum(n * n) AS squares,
           CAST(max(x) - min(x) + 1 AS DOUBLE) * (max(y) - min(y) + 1) * (max(d) - min(d) + 1) AS cells
    FROM c
),
s AS (SELECT unnest([-1, 0, 1]) AS s),
g AS (
    SELECT c.x + a.s AS x, c.y + b.s AS y, CAST(c.d + t.s AS DATE) AS d, sum(c.n) AS inside,
           sum(CASE WHEN a.s = 0 AND b.s = 0 AND t.s = 0 THEN c.n ELSE 0 END) AS own
    FROM c, s a, s b, s t GROUP BY ALL
),
k AS (
    SELECT g.*, e.*, CAST((1 + CAST(x > x1 AS INTEGER) + CAST(x < x2 AS INTEGER)) * (1 + CAST(y > y1 AS INTEGER) + CAST(y < y2 AS INTEGER))
               * (1 + CAST(d > d1 AS INTEGER) + CAST(d < d2 AS INTEGER)) AS DOUBLE) AS k
    FROM g, e WHERE x BETWEEN x1 AND x2 AND y BETWEEN y1 AND y2 AND d BETWEEN d1 AND d2
),
v AS (
    SELECT x, y, d, own, (inside - total / cells * k)
               / (sqrt(squares / cells - (total / cells) ** 2) * sqrt((cells * k - k * k) / (cells - 1))) AS score
    FROM k
),
r AS (SELECT *, rank() OVER (ORDER BY round(score, 9) DESC) AS place FROM v WHERE score > 0)
SELECT x AS cell_x, y AS cell_y, d AS pickup_date, own AS number_of_pickups, score, place FROM r WHERE place <= 50
