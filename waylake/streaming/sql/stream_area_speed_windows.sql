SELECT floor(latitude * 10)::INT AS cell_lat, floor(longitude * 10)::INT AS cell_lon,
    time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS events, avg(speed) AS avg_speed,
    min(speed) AS min_speed, max(speed) AS max_speed
FROM (SELECT *, unnest([0, 5]) AS back FROM vehicle) JOIN places USING (lat_lon)
WHERE event_time IS NOT NULL AND plausible
GROUP BY ALL
