WITH stored AS (
    SELECT 'location_history' AS table_name, device_id FROM location_history
    UNION ALL SELECT 'track_points', device_id FROM track_points
    UNION ALL SELECT 'vehicle_events', device_id FROM vehicle_events
    UNION ALL SELECT 'gps_events', device_id FROM gps_events
    UNION ALL SELECT 'traffic_events', device_id FROM traffic_events
    UNION ALL SELECT 'weather_events', device_id FROM weather_events
    UNION ALL SELECT 'emergency_events', device_id FROM emergency_events
), judged AS (
    SELECT *, device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM vehicles) AS erased
    FROM stored
)
SELECT table_name, device_id, erased, count(*) AS rows_before, if(erased, 0, count(*)) AS rows_after
FROM judged GROUP BY table_name, device_id, erased
