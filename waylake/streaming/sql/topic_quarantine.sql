SELECT message_id, topic,
    CASE WHEN names IS NULL THEN 'unknown_topic'
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'not_object'
        WHEN event_id IS NULL OR device_id IS NULL OR (doc ->> 'timestamp') IS NULL THEN 'missing_field'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN len([name FOR name IN number_names IF (doc ->> name) IS NOT NULL
            AND (numbers[name] IS NULL OR (name = 'year' AND model_year IS NULL))]) > 0 THEN 'bad_number'
        WHEN topic <> 'gps_data' AND latitude IS NULL THEN 'bad_location'
        WHEN msg_key IS DISTINCT FROM event_id THEN 'bad_key' END AS reason
FROM messages LEFT JOIN declared_fields USING (topic)
    LEFT JOIN places ON places.lat_lon = location_json
WHERE reason IS NOT NULL
