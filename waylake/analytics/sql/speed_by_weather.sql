WITH taken AS (
    SELECT v.device_id, speed, weather_type, precipitation
    FROM vehicle v LEFT JOIN weather w ON w.device_id = v.device_id
        AND w.event_time BETWEEN v.event_time - INTERVAL 1800 SECOND AND v.event_time
    WHERE v.device_id IS NOT NULL AND v.event_time IS NOT NULL AND plausible
    QUALIFY row_number() OVER (PARTITION BY v.event_id ORDER BY w.event_time DESC, w.event_id) = 1
)
SELECT weather_type, count(*) AS events, count(DISTINCT device_id) AS devices, avg(speed) AS avg_speed,
    stddev_samp(speed) AS stddev_speed,
    avg(precipitation) FILTER (isfinite(precipitation)) AS avg_precipitation
FROM taken GROUP BY weather_type
