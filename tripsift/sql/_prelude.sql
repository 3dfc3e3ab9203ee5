-- Shared definitions: parsed forget list, normalized zones, selected and labelled trips.
fl_raw AS (
    SELECT taxi_id AS raw_taxi_id, regexp_replace(taxi_id, '^\s+|\s+$', '', 'g') AS t FROM forget_list
),
fl_parsed AS (
    SELECT raw_taxi_id,
           CASE WHEN regexp_matches(t, '^[0-9]+$') THEN TRY_CAST(t AS INTEGER) END AS taxi_id
    FROM fl_raw
),
fl AS (SELECT DISTINCT taxi_id FROM fl_parsed WHERE taxi_id IS NOT NULL),
z_trim AS (
    SELECT h3_index AS raw_h3_index, regexp_replace(h3_index, '^\s+|\s+$', '', 'g') AS c, zone, borough, location_id
    FROM zones
),
z AS (
    SELECT raw_h3_index,
           CASE WHEN regexp_matches(c, '^[0-9]+$') AND TRY_CAST(c AS BIGINT) IS NOT NULL
                THEN lower(hex(TRY_CAST(c AS BIGINT))) END AS h3_index,
           zone, borough, location_id
    FROM z_trim
),
zk AS (SELECT * FROM z WHERE h3_index IS NOT NULL),
valid AS (SELECT * FROM trips WHERE trip_distance > 0 AND isfinite(trip_distance)),
win AS (
    SELECT * FROM valid
    WHERE tpep_pickup_datetime >= TIMESTAMP '2015-01-15 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2015-02-16 00:00:00'
),
sel AS (SELECT w.* FROM win w WHERE NOT EXISTS (SELECT 1 FROM fl WHERE fl.taxi_id = w.taxi_id)),
pl AS (
    SELECT s.*, zp.zone AS pickup_zone, zp.borough AS pickup_borough
    FROM sel s LEFT JOIN zk zp ON s.pickup_h3_index = zp.h3_index
),
dl AS (
    SELECT s.*, zd.zone AS dropoff_zone, zd.borough AS dropoff_borough
    FROM sel s LEFT JOIN zk zd ON s.dropoff_h3_index = zd.h3_index
),
bl AS (
    SELECT s.*, zp.zone AS pickup_zone, zp.borough AS pickup_borough,
           zd.zone AS dropoff_zone, zd.borough AS dropoff_borough
    FROM sel s
    LEFT JOIN zk zp ON s.pickup_h3_index = zp.h3_index
    LEFT JOIN zk zd ON s.dropoff_h3_index = zd.h3_index
),
loc AS (
    SELECT * FROM bl
    WHERE pickup_zone IS NOT NULL AND pickup_borough IS NOT NULL
      AND dropoff_zone IS NOT NULL AND dropoff_borough IS NOT NULL
),
fares AS (
    SELECT CAST(round(trip_distance) AS BIGINT) AS trip_distance,
           CASE WHEN count(total_amount) > 0 THEN
               sign(sum(CAST(round(total_amount * 100) AS BIGINT)))
               * CAST((2 * abs(CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS HUGEINT)) + count(total_amount))
                      // (2 * count(total_amount)) AS DOUBLE) / 100
           END AS average_total_fare,
           count(*) AS number_of_trips
    FROM loc
    GROUP BY 1
),
by_date_hour AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
           count(*) AS number_of_trips
    FROM sel GROUP BY 1, 2
),
routes AS (
    SELECT CASE WHEN pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL THEN pickup_zone END AS pickup_zone,
           CASE WHEN pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL THEN dropoff_zone END AS dropoff_zone,
           count(*) AS number_of_dropoffs
    FROM bl GROUP BY 1, 2
)
