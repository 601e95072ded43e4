SELECT topic, event_id, device_id, event_time FROM messages SEMI JOIN declared_fields USING (topic)
