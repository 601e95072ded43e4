SELECT point_id, id AS event_id, device_id, camera_id, [latitude, longitude] AS lat_lon,
    event_time, snapshot
FROM usable_points JOIN point_ids USING (point_id)
WHERE namespace = 'traffic'
