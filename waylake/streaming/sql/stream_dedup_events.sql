SELECT DISTINCT topic, event_id, device_id, event_time FROM messages
WHERE event_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
