SELECT event_id, device_id, event_time, numbers['speed'] AS speed, doc ->> 'direction' AS direction,
    doc ->> 'vehicleType' AS vehicle_type
FROM messages WHERE topic = 'gps_data'
