SELECT device_id, count(*) AS messages,
    count(*) FILTER (lag < -120) AS ahead, count(*) FILTER (lag > 120) AS behind,
    min(lag) AS min_lag, max(lag) AS max_lag,
    CASE WHEN ahead > greatest(count(*) / 2, 5) THEN 'ahead'
        WHEN behind > greatest(count(*) / 2, 5) THEN 'behind' END AS finding
FROM (SELECT device_id, trunc(epoch(broker_time - event_utc))::BIGINT AS lag FROM timed_messages)
WHERE device_id IS NOT NULL GROUP BY device_id
