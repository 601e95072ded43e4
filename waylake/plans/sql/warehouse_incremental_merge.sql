SELECT * FROM (
    SELECT event_id, device_id, event_time, speed, make, model, NULL::BIGINT AS source_message_id
    FROM vehicle
    UNION ALL
    SELECT event_id, device_id, event_time, numbers['speed'], doc ->> 'make', doc ->> 'model', message_id
    FROM messages WHERE topic = 'vehicle_data'
)
WHERE event_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY source_message_id NULLS FIRST) = 1
