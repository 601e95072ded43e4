SELECT event_id, device_id, event_time, latitude, longitude,
    12742 * asin(least(1, list_distance(unit, lag(unit) OVER in_time) / 2))
        / (epoch(event_time - lag(event_time) OVER in_time) / 3600) AS speed_in,
    12742 * asin(least(1, list_distance(unit, lead(unit) OVER in_time) / 2))
        / (epoch(lead(event_time) OVER in_time - event_time) / 3600) AS speed_out
FROM fixes WINDOW in_time AS (PARTITION BY device_id ORDER BY event_time)
QUALIFY speed_in > 250 AND speed_out > 250
