WITH steps AS (
    SELECT device_id, lower(trim(fuel_type, ' ')) AS fuel_type, make, model, speed, plausible,
        12742 * asin(least(1, list_distance(unit, lag(unit) OVER in_time) / 2)) AS km,
        epoch(event_time - lag(event_time) OVER in_time) AS gap
    FROM fixes WINDOW in_time AS (PARTITION BY device_id ORDER BY event_time)
)
SELECT (3 - grouping(fuel_type) - grouping(make) - grouping(model))::INT AS depth, fuel_type, make,
    model, count(*) AS fixes, count(DISTINCT device_id) AS devices,
    coalesce(sum(km) FILTER (gap <= 600 AND km / gap * 3600 <= 250), 0) AS distance_km,
    avg(speed) FILTER (plausible) AS avg_speed
FROM steps GROUP BY ROLLUP (fuel_type, make, model) HAVING count(*) > 0
