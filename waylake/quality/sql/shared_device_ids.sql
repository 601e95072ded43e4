WITH steps AS (
    SELECT device_id, event_time,
        12742 * asin(least(1, list_distance(unit, coalesce(lag(unit) OVER device, unit)) / 2))
            > epoch(event_time - lag(event_time) OVER device) * 250 / 3600 + 1 AS leap
    FROM fixes WHERE latitude <> 0 OR longitude <> 0
    WINDOW device AS (PARTITION BY device_id ORDER BY event_time)
), judged AS (
    SELECT *, lag(leap) OVER device AND leap = lag(leap, 2) OVER device
        AND epoch(event_time - lag(event_time, 3) OVER device) <= 1800 AS is_switch
    FROM steps WINDOW device AS (PARTITION BY device_id ORDER BY event_time)
), days AS (
    SELECT device_id, count(*) AS fixes, count(*) FILTER (is_switch) AS switches
    FROM judged GROUP BY device_id, event_time::DATE
)
SELECT device_id, sum(fixes)::BIGINT AS fixes, sum(switches)::BIGINT AS switches,
    max(switches) AS most_in_a_day, most_in_a_day >= 6 AS is_shared
FROM days GROUP BY device_id
