WITH moments AS (
    SELECT device_id, event_time, list(DISTINCT feed) AS feeds FROM landed
    WHERE event_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT device_id, event_time::DATE AS event_date, count(*) AS moments,
    count(*) FILTER (len(feeds) = 5) AS complete_moments,
    count(*) FILTER ('vehicle' NOT IN feeds) AS missing_vehicle,
    count(*) FILTER ('gps' NOT IN feeds) AS missing_gps,
    count(*) FILTER ('traffic' NOT IN feeds) AS missing_traffic,
    count(*) FILTER ('weather' NOT IN feeds) AS missing_weather,
    count(*) FILTER ('emergency' NOT IN feeds) AS missing_emergency
FROM moments GROUP BY ALL
