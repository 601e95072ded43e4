SELECT v.event_id, device_id, event_time,
    row_number() OVER (PARTITION BY device_id, event_time::DATE ORDER BY event_time, v.event_id) - 1
        AS route_seq,
    latitude, longitude, v.speed, g.speed AS gps_speed, vehicle_type, camera_id, temperature,
    precipitation, wind_speed, humidity, weather_type, air_quality_index, incident_type,
    status AS incident_status
FROM vehicle v JOIN places USING (lat_lon)
    LEFT JOIN (SELECT DISTINCT ON (device_id, event_time) * FROM gps ORDER BY event_id) g
        USING (device_id, event_time)
    LEFT JOIN (SELECT DISTINCT ON (device_id, event_time) * FROM traffic ORDER BY event_id) t
        USING (device_id, event_time)
    LEFT JOIN (SELECT DISTINCT ON (device_id, event_time) * FROM weather ORDER BY event_id) w
        USING (device_id, event_time)
    LEFT JOIN (SELECT DISTINCT ON (device_id, event_time) * FROM emergency ORDER BY event_id) e
        USING (device_id, event_time)
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
