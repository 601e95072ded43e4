SELECT event_id, device_id, event_time, camera_id, lat_lon,
    CASE WHEN length(snapshot) % 4 = 0 AND regexp_full_match(snapshot, '[A-Za-z0-9+/]+={0,2}')
        THEN sha256(from_base64(snapshot)) END AS picture_id
FROM traffic
