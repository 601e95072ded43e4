SELECT point_id, id AS event_id, device_id, event_time, [latitude, longitude] AS lat_lon,
    vehicle_speed AS speed, direction, make, model, model_year, fuel_type
FROM usable_points JOIN point_ids USING (point_id) LEFT JOIN vehicles USING (device_id)
WHERE namespace = 'vehicle'
