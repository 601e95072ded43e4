-- The result when all messages come in one batch, so that none is behind the watermark.
WITH timed AS (
    SELECT topic, broker_time,
        [event_time + to_hours(h) FOR h IN [4, 5]
         IF timezone('America/New_York', timezone('UTC', event_time + to_hours(h))) = event_time] AS instants,
        least(broker_time, CASE WHEN instants[2] <= broker_time THEN instants[2]
            ELSE coalesce(instants[1], event_time + INTERVAL 5 HOUR) END) AS instant
    FROM messages WHERE event_time IS NOT NULL AND topic IN (SELECT topic FROM declared_fields)
)
SELECT topic, date_trunc('minute', instant) AS minute_utc,
    timezone('America/New_York', timezone('UTC', minute_utc)) AS minute_local, count(*) AS events
FROM timed
WHERE minute_utc + INTERVAL 3 MINUTE <= (SELECT max(instant) FROM timed t WHERE t.topic = timed.topic)
GROUP BY ALL
