WITH contacts AS (
    SELECT a.device_id AS device_a, b.device_id AS device_b, a.event_time,
        12742000 * asin(least(1, list_distance(a.unit, b.unit) / 2)) AS metres
    FROM fixes a JOIN fixes b
        ON b.event_time BETWEEN a.event_time - INTERVAL 30 SECOND AND a.event_time + INTERVAL 30 SECOND
)
SELECT device_a, device_b, count(*) AS contacts, min(event_time) AS first_time,
    max(event_time) AS last_time, min(metres) AS min_metres
FROM contacts WHERE metres <= 100 GROUP BY device_a, device_b HAVING min(device_a) < min(device_b)
