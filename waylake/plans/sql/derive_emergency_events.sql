SELECT point_id, event.id AS event_id, device_id, incident.id AS incident_id, incident_type,
    event_time, [latitude, longitude] AS lat_lon, incident_status AS status,
    incident_description AS description
FROM usable_points JOIN point_ids event USING (point_id) JOIN point_ids incident USING (point_id)
WHERE event.namespace = 'emergency' AND incident.namespace = 'incident'
