SELECT message_id, topic, event_time, event_utc, later_utc IS NOT NULL AS ambiguous,
    floor((epoch_us(broker_time) - epoch_us(event_utc)) / 1000)::BIGINT AS lag_ms
FROM timed_messages
