WITH sightings AS (
    SELECT * FROM traffic WHERE device_id IS NOT NULL AND camera_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY event_id = min(event_id) OVER (PARTITION BY device_id, event_time)
), passages AS (
    SELECT device_id, lag(camera_id) OVER in_time AS from_camera, camera_id AS to_camera,
        epoch(event_time - lag(event_time) OVER in_time) AS seconds
    FROM sightings WINDOW in_time AS (PARTITION BY device_id ORDER BY event_time)
)
SELECT from_camera, to_camera, count(*) AS passages, count(DISTINCT device_id) AS devices,
    min(seconds) AS min_seconds, quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.95) AS p95_seconds
FROM passages WHERE from_camera <> to_camera AND seconds <= 1800 GROUP BY ALL
