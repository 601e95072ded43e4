WITH centres AS (
    SELECT place_name, address, median(latitude) AS latitude, median(longitude) AS longitude
    FROM location_history
    WHERE place_name IS NOT NULL AND address IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER device AS n, lead(event_time) OVER device AS next_time
    FROM fixes WINDOW device AS (PARTITION BY device_id ORDER BY event_time)
), inside AS (
    SELECT device_id, place_name, address, event_time, next_time,
        n - row_number() OVER (PARTITION BY device_id, place_name, address ORDER BY n) AS visit
    FROM centres c JOIN numbered f ON f.latitude BETWEEN c.latitude - 0.001 AND c.latitude + 0.001
    WHERE 12742000 * asin(least(1, list_distance(f.unit, [
        cos(radians(c.latitude)) * cos(radians(c.longitude)),
        cos(radians(c.latitude)) * sin(radians(c.longitude)), sin(radians(c.latitude))]) / 2)) <= 100
)
SELECT device_id, place_name, address, min(event_time) AS enter_time, max(event_time) AS last_time,
    count(*) AS fixes, last(next_time ORDER BY event_time) AS exit_time
FROM inside GROUP BY device_id, place_name, address, visit
