WITH opened AS (
    SELECT * FROM reports WHERE lower(status) = 'active'
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY event_time, event_id) = 1
), timed AS (
    SELECT *, (
        SELECT epoch(min(later.event_time) - opened.event_time) / 60 FROM reports later
        WHERE later.incident_id = opened.incident_id AND lower(later.status) = 'resolved'
            AND later.event_time >= opened.event_time) AS minutes
    FROM opened
)
SELECT incident_type, event_time::DATE AS open_date, count(*) AS incidents, count(minutes) AS resolved,
    count(*) - count(minutes) AS unresolved, avg(minutes) AS mean_minutes,
    median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM timed GROUP BY ALL
