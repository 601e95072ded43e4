WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time) AS n FROM fixes
), in_range AS (
    SELECT camera_id, device_id, event_time,
        n - row_number() OVER (PARTITION BY camera_id, device_id ORDER BY n) AS pass
    FROM cameras c JOIN numbered f ON f.latitude BETWEEN c.latitude - 0.001 AND c.latitude + 0.001
    WHERE 12742000 * asin(least(1, list_distance(f.unit, [
        cos(radians(c.latitude)) * cos(radians(c.longitude)),
        cos(radians(c.latitude)) * sin(radians(c.longitude)), sin(radians(c.latitude))]) / 2)) <= 50
), passes AS (
    SELECT camera_id, device_id, min(event_time) AS enter_time, max(event_time) AS last_time
    FROM in_range GROUP BY camera_id, device_id, pass
), judged AS (
    SELECT *, EXISTS (FROM traffic t WHERE t.camera_id = p.camera_id AND t.device_id = p.device_id
        AND t.event_time BETWEEN enter_time AND last_time) AS seen
    FROM passes p
)
SELECT camera_id, enter_time::DATE AS event_date, count(*) AS passes,
    count(*) FILTER (seen) AS detected, detected / count(*) AS detection_rate
FROM judged GROUP BY camera_id, event_date
