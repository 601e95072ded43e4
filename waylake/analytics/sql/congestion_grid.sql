WITH readings AS (
    SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon, *,
        quantile_cont(speed, 0.85) OVER (PARTITION BY cell_lat, cell_lon) AS free_flow
    FROM vehicle JOIN places USING (lat_lon)
    WHERE event_time IS NOT NULL AND plausible
)
SELECT cell_lat, cell_lon, isodow(event_time) >= 6 AS weekend, hour(event_time)::INT AS hour_of_day,
    count(*) AS events, avg(speed) AS avg_speed, free_flow,
    avg(speed) / nullif(free_flow, 0) AS speed_ratio
FROM readings GROUP BY cell_lat, cell_lon, weekend, hour_of_day, free_flow
