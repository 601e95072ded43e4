WITH judged AS (
    SELECT *, event_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL AS sound
    FROM landed
)
SELECT feed, event_time::DATE AS event_date, count(*) AS rows_read,
    count(*) FILTER (NOT sound) AS rows_rejected,
    count(*) FILTER (sound) - count(DISTINCT event_id) FILTER (sound) AS rows_repeated,
    count(DISTINCT event_id) FILTER (sound) AS rows_loaded,
    count(DISTINCT device_id) FILTER (sound) AS devices
FROM judged GROUP BY ALL
