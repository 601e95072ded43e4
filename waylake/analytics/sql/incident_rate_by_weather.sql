WITH readings AS (
    SELECT weather_type, EXISTS (
        FROM emergency e WHERE e.device_id = w.device_id AND e.event_time = w.event_time
            AND incident_type <> 'None')::INT AS hit
    FROM weather w WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND weather_type IS NOT NULL
    QUALIFY event_id = min(event_id) OVER (PARTITION BY device_id, event_time)
)
SELECT weather_type, count(*) AS readings, sum(hit)::BIGINT AS hits, 1000 * avg(hit) AS hits_per_1000,
    avg(hit) / (SELECT nullif(avg(hit), 0) FROM readings) AS relative_risk
FROM readings GROUP BY weather_type
