WITH linked AS (
    SELECT *, shard_offset - lag(shard_offset) OVER in_order AS step,
        epoch_us(broker_time) - epoch_us(lag(broker_time) OVER in_order) AS silence,
        min(shard_offset) OVER (PARTITION BY topic, shard, msg_key) AS first_delivery
    FROM topic_messages WINDOW in_order AS (PARTITION BY topic, shard ORDER BY shard_offset, message_id)
)
SELECT topic, shard, count(*) AS messages, min(shard_offset) AS first_offset,
    max(shard_offset) AS last_offset,
    last_offset - first_offset + 1 - count(DISTINCT shard_offset) AS missing_offsets,
    count(*) FILTER (step > 1) AS gaps,
    count(msg_key) FILTER (shard_offset > first_delivery) AS redelivered,
    floor(max(silence) / 1000)::BIGINT AS longest_silence_ms
FROM linked GROUP BY topic, shard
