SELECT v.event_id, device_id, event_time, v.lat_lon, speed, w.event_id AS weather_event_id,
    temperature, precipitation, weather_type
FROM vehicle v LEFT JOIN weather w USING (device_id, event_time)
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.event_id ORDER BY w.event_id) = 1
