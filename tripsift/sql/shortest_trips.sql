SELECT * EXCLUDE (place) FROM (SELECT *, rank() OVER (ORDER BY trip_distance) AS place FROM bl) WHERE place <= 20
