WITH lags AS (
    SELECT topic,
        epoch(max(event_utc) OVER (PARTITION BY topic, shard ORDER BY shard_offset, message_id)
            - event_utc) AS behind,
        unnest([0, 30, 120, 600, 1800, 3600, 21600, 86400]) AS delay_seconds
    FROM timed_messages
)
SELECT topic, delay_seconds, count(*) FILTER (behind > delay_seconds) AS late,
    count(*) AS messages, late / count(*) AS late_share
FROM lags GROUP BY topic, delay_seconds
