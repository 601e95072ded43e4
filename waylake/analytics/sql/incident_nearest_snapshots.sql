WITH near AS (
    SELECT incident_id, t.event_id, camera_id,
        12742000 * asin(least(1, list_distance(i.unit, t.unit) / 2)) AS metres,
        trunc(epoch(t.event_time - i.event_time))::BIGINT AS seconds_after
    FROM incidents i JOIN (FROM traffic JOIN places USING (lat_lon)) t
        ON t.event_time BETWEEN i.event_time - INTERVAL 900 SECOND AND i.event_time + INTERVAL 900 SECOND
    WHERE camera_id IS NOT NULL AND snapshot <> '' AND metres <= 2000
)
SELECT incident_id, row_number() OVER (PARTITION BY incident_id ORDER BY metres, event_id)::INT AS nearness,
    event_id, camera_id, metres, seconds_after
FROM near QUALIFY nearness <= 3
