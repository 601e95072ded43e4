WITH hourly AS (
    SELECT camera_id, date_trunc('hour', event_time) AS hour_start, count(*) AS events,
        count(DISTINCT device_id) AS devices
    FROM traffic WHERE camera_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT this.*,
    sum(other.events) FILTER (datediff('hour', other.hour_start, this.hour_start) BETWEEN 0 AND 23)::BIGINT
        AS events_24h,
    coalesce(max(other.events) FILTER (datediff('hour', other.hour_start, this.hour_start) = 24), 0)
        AS events_day_before
FROM hourly this JOIN hourly other USING (camera_id) GROUP BY ALL
