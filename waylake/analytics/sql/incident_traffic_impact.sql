WITH near AS (
    SELECT incident_id, v.device_id, speed, v.event_time >= i.event_time AS later
    FROM incidents i JOIN (FROM vehicle JOIN places USING (lat_lon)) v
        ON v.event_time >= i.event_time - INTERVAL 15 MINUTE
        AND v.event_time < i.event_time + INTERVAL 15 MINUTE
    WHERE plausible AND 12742 * asin(least(1, list_distance(i.unit, v.unit) / 2)) <= 1
)
SELECT incident_id, event_time AS incident_time, count(*) FILTER (NOT later) AS readings_before,
    avg(speed) FILTER (NOT later) AS speed_before, count(*) FILTER (later) AS readings_after,
    avg(speed) FILTER (later) AS speed_after,
    count(DISTINCT near.device_id) FILTER (later) AS devices_after
FROM incidents LEFT JOIN near USING (incident_id) GROUP BY ALL
