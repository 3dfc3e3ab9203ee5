, ups AS (SELECT pickup_zone AS zone, count(*) AS n FROM pl WHERE pickup_zone IS NOT NULL GROUP BY 1),
downs AS (SELECT dropoff_zone AS zone, count(*) AS n FROM dl WHERE dropoff_zone IS NOT NULL GROUP BY 1)
SELECT coalesce(u.zone, d.zone) AS zone, coalesce(u.n, 0) AS number_of_pickups, coalesce(d.n, 0) AS number_of_dropoffs,
       coalesce(u.n, 0) - coalesce(d.n, 0) AS net_flow
FROM ups u FULL OUTER JOIN downs d ON u.zone = d.zone
