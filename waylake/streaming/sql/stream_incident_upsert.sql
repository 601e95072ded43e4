SELECT incident_id, min(event_time) OVER incident AS first_time, event_time AS last_time,
    count(*) OVER incident AS reports, incident_type, lower(status) AS status, lat_lon, description
FROM reports WHERE lower(status) IN ('active', 'resolved')
WINDOW incident AS (PARTITION BY incident_id)
QUALIFY row_number() OVER (incident ORDER BY event_time DESC, lower(status) DESC, event_id) = 1
