, p AS (
    SELECT payment_type, count(*) AS n,
           sum(coalesce(CAST(round(tip_amount * 100) AS BIGINT), 0)) AS tips,
           sum(CAST(round(fare_amount * 100) AS BIGINT)) AS fares
    FROM sel WHERE fare_amount > 0 GROUP BY 1
)
SELECT payment_type, n AS number_of_trips,
       CASE WHEN fares > 0 THEN sign(tips) * CAST((2 * abs(CAST(tips AS HUGEINT)) * 10000 + fares) // (2 * fares) AS DOUBLE) / 10000 END AS tip_share
FROM p
