WITH readings AS (
    SELECT * FROM gps WHERE device_id IS NOT NULL AND event_time IS NOT NULL
), placed AS (
    SELECT r.event_id, a.event_time < b.event_time AS interpolated,
        if(interpolated, epoch(r.event_time - a.event_time) / epoch(b.event_time - a.event_time), 0)
            AS progress,
        a.latitude + (b.latitude - a.latitude) * progress AS latitude,
        a.longitude + (b.longitude - a.longitude) * progress AS longitude
    FROM readings r
        ASOF JOIN fixes a ON a.device_id = r.device_id AND r.event_time >= a.event_time
        ASOF JOIN fixes b ON b.device_id = r.device_id AND r.event_time <= b.event_time
    WHERE epoch(b.event_time - a.event_time) <= 600
        AND 12742 * asin(least(1, list_distance(a.unit, b.unit) / 2))
            <= epoch(b.event_time - a.event_time) * 250 / 3600
)
SELECT event_id, device_id, event_time, speed, latitude, longitude, interpolated
FROM readings LEFT JOIN placed USING (event_id)
