SELECT taxi_id, total_amount, number_of_trips, rnk AS rank FROM (
    SELECT *, CAST(rank() OVER (ORDER BY total_amount DESC) AS INTEGER) AS rnk FROM (
        SELECT taxi_id, count(*) AS number_of_trips,
               CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_amount
        FROM sel WHERE taxi_id IS NOT NULL GROUP BY 1
    ) WHERE total_amount IS NOT NULL
) WHERE rnk <= 10
