WITH marked AS (
    SELECT *, 12742 * asin(least(1, list_distance(unit, lag(unit) OVER in_time) / 2)) AS km,
        begin_utc IS DISTINCT FROM lag(end_utc) OVER in_time
            OR activity IS DISTINCT FROM lag(activity) OVER in_time AS starts
    FROM journey_points WINDOW in_time AS (PARTITION BY device_id ORDER BY begin_utc, end_utc)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY begin_utc, end_utc) AS leg_no
    FROM marked
)
SELECT device_id, leg_no, activity, min(begin_utc) AS begin_utc, max(end_utc) AS end_utc,
    count(*) AS points, epoch(max(end_utc) - min(begin_utc))::BIGINT AS seconds,
    coalesce(sum(km) FILTER (NOT starts), 0) AS distance_km
FROM numbered GROUP BY ALL
