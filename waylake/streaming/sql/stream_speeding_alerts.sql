WITH readings AS (
    SELECT * FROM gps
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND plausible
    QUALIFY event_id = min(event_id) OVER (PARTITION BY device_id, event_time)
), marked AS (
    SELECT *, speed <= 50 OR epoch(event_time - lag(event_time) OVER in_time) > 300 AS breaks
    FROM readings WINDOW in_time AS (PARTITION BY device_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY device_id ORDER BY event_time) AS run
    FROM marked
)
SELECT device_id, min(event_time) AS start_time, list(event_time ORDER BY event_time)[3] AS alert_time,
    max(event_time) AS end_time, count(*) AS readings, max(speed) AS max_speed
FROM numbered WHERE speed > 50 GROUP BY device_id, run HAVING count(*) >= 3
