SELECT r.event_id AS report_id, v.event_id AS vehicle_event_id, incident_id, v.device_id,
    v.event_time, 12742000 * asin(least(1, list_distance(r.unit, v.unit) / 2)) AS metres
FROM (FROM reports JOIN places USING (lat_lon)) r JOIN (FROM vehicle JOIN places USING (lat_lon)) v
    ON v.event_time BETWEEN r.event_time AND r.event_time + INTERVAL 600 SECOND
WHERE lower(status) = 'active' AND r.device_id <> v.device_id AND metres <= 1000
