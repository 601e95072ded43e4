WITH gaps AS (
    SELECT *, epoch(event_time - lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time)) AS gap
    FROM gps WHERE device_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY device_id ORDER BY event_time) AS trip
    FROM gaps
)
SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS events,
    avg(speed) FILTER (plausible) AS avg_speed,
    max(speed) FILTER (plausible) AS max_speed
FROM numbered GROUP BY device_id, trip
