WITH instants AS (
    SELECT DISTINCT place_name, address, unnest([begin_utc, end_utc]) AS instant FROM named_stays
), occupancy AS (
    SELECT place_name, address, instant, count(*) AS stops,
        count(*) FILTER (begin_utc <= instant AND instant < end_utc) AS present,
        epoch(lead(instant) OVER (PARTITION BY place_name, address ORDER BY instant) - instant) AS lasts
    FROM instants JOIN named_stays USING (place_name, address) GROUP BY place_name, address, instant
)
SELECT place_name, address, stops, max(present) AS peak,
    first(instant ORDER BY present DESC, instant) AS peak_at,
    sum(lasts) FILTER (present > 0) AS occupied_seconds
FROM occupancy GROUP BY ALL
