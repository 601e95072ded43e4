WITH marked AS (
    SELECT *, coalesce(speed >= 0 AND speed < 1, false) AS standing,
        epoch(event_time - lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time)) AS gap
    FROM fixes
), numbered AS (
    SELECT *, count(*) FILTER (NOT standing OR gap > 600)
        OVER (PARTITION BY device_id ORDER BY event_time) AS run
    FROM marked
)
SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time,
    floor(epoch(end_time - start_time))::BIGINT AS seconds, count(*) AS fixes,
    avg(latitude) AS latitude, avg(longitude) AS longitude
FROM numbered WHERE standing GROUP BY device_id, run HAVING seconds >= 300
