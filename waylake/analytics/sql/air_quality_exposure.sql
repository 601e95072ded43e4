WITH readings AS (
    SELECT * FROM weather
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(air_quality_index)
        AND air_quality_index BETWEEN 0 AND 500
    QUALIFY event_id = min(event_id) OVER (PARTITION BY device_id, event_time)
), weighted AS (
    SELECT *, epoch(event_time - lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time)) AS gap,
        CASE WHEN gap <= 600 THEN gap ELSE 0 END AS seconds
    FROM readings
)
SELECT device_id, event_time::DATE AS event_date, count(*) AS readings,
    floor(sum(seconds))::BIGINT AS covered_seconds,
    sum(air_quality_index * seconds) / nullif(sum(seconds), 0) AS weighted_index,
    max(air_quality_index) AS max_index,
    floor(coalesce(sum(seconds) FILTER (air_quality_index > 100), 0))::BIGINT AS seconds_above_100
FROM weighted GROUP BY ALL
