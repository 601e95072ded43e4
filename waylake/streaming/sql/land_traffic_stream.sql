SELECT event_id, device_id, doc ->> 'cameraId' AS camera_id, lat_lon, event_time,
    doc ->> 'snapshot' AS snapshot
FROM messages WHERE topic = 'traffic_data'
