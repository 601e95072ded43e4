WITH gaps AS (
    SELECT device_id, event_time, latitude, longitude, lead(event_time) OVER in_time AS next_time,
        lead(latitude) OVER in_time - latitude AS north, lead(longitude) OVER in_time - longitude AS east
    FROM fixes WINDOW in_time AS (PARTITION BY device_id ORDER BY event_time)
), minutes AS (
    SELECT *, unnest(range(date_trunc('minute', event_time) + INTERVAL 1 MINUTE, next_time,
        INTERVAL 1 MINUTE)) AS minute_time
    FROM gaps WHERE epoch(next_time - event_time) <= 600
)
SELECT device_id, event_time AS minute_time, latitude, longitude, false AS interpolated
FROM fixes WHERE event_time = date_trunc('minute', event_time)
UNION ALL
SELECT device_id, minute_time,
    latitude + north * epoch(minute_time - event_time) / epoch(next_time - event_time),
    longitude + east * epoch(minute_time - event_time) / epoch(next_time - event_time), true
FROM minutes
