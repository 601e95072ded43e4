SELECT point_id, id AS event_id, device_id, event_time, gps_speed AS speed, direction,
    coalesce(vehicle_type, 'private') AS vehicle_type
FROM usable_points JOIN point_ids USING (point_id) LEFT JOIN vehicles USING (device_id)
WHERE namespace = 'gps'
