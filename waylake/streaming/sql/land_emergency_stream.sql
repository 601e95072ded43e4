SELECT event_id, device_id, doc ->> 'incidentId' AS incident_id, doc ->> 'type' AS incident_type,
    event_time, lat_lon, doc ->> 'status' AS status, doc ->> 'description' AS description
FROM messages WHERE topic = 'emergency_data'
