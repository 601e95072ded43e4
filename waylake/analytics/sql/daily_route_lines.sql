WITH numbered AS (
    SELECT *, event_time::DATE AS event_date, row_number() OVER in_day - 1 AS place,
        12742 * asin(least(1, list_distance(unit, lag(unit) OVER in_day) / 2)) AS km
    FROM fixes WINDOW in_day AS (PARTITION BY device_id, event_time::DATE ORDER BY event_time)
)
SELECT device_id, event_date, (place // 1000)::INT AS piece_no, count(*)::INT AS points,
    min(event_time) AS start_time, max(event_time) AS end_time,
    list(latitude ORDER BY event_time) AS latitudes, list(longitude ORDER BY event_time) AS longitudes,
    coalesce(sum(km) FILTER (place % 1000 > 0), 0) AS length_km
FROM numbered GROUP BY ALL
