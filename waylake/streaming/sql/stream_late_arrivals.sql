SELECT message_id, topic, event_time,
    max(event_time) OVER (PARTITION BY topic, shard ORDER BY shard_offset
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS watermark_time,
    epoch(watermark_time - event_time)::BIGINT AS seconds_late
FROM messages WHERE event_time IS NOT NULL
QUALIFY event_time < watermark_time
