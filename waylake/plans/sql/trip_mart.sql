WITH steps AS (
    SELECT *, epoch(event_time - lag(event_time) OVER device) AS gap,
        12742 * asin(list_distance(unit, coalesce(lag(unit) OVER device, unit)) / 2) AS km
    FROM fixes WINDOW device AS (PARTITION BY device_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY device_id ORDER BY event_time) AS trip
    FROM steps
), trips AS (
    SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time,
        arg_min(latitude, event_time) AS start_latitude,
        arg_min(longitude, event_time) AS start_longitude,
        arg_max(latitude, event_time) AS end_latitude,
        arg_max(longitude, event_time) AS end_longitude,
        count(*) AS fixes, sum(if(gap <= 600 AND km <= gap * 250 / 3600, km, 0)) AS distance_km,
        avg(speed) FILTER (plausible) AS avg_speed, max(speed) FILTER (plausible) AS max_speed
    FROM numbered GROUP BY device_id, trip
), met AS (
    SELECT device_id, event_time, temperature, precipitation FROM weather
    UNION ALL BY NAME SELECT device_id, event_time, camera_id FROM traffic
    UNION ALL BY NAME SELECT device_id, event_time, incident_type FROM emergency
)
SELECT trips.*, min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
    max(precipitation) FILTER (isfinite(precipitation)) AS max_precipitation,
    count(camera_id) AS camera_sightings,
    count(*) FILTER (incident_type <> 'None') AS incident_reports
FROM trips LEFT JOIN met
    ON met.device_id = trips.device_id AND event_time BETWEEN start_time AND end_time
GROUP BY ALL
