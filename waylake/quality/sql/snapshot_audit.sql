WITH judged AS (
    SELECT *, event_time::DATE AS event_date,
        CASE WHEN coalesce(snapshot, '') = '' THEN 'missing'
            WHEN length(snapshot) % 4 = 0 AND regexp_full_match(snapshot, '[A-Za-z0-9+/]*={0,2}')
                THEN 'sound'
            ELSE 'corrupt' END AS state,
        count(*) OVER (PARTITION BY camera_id, event_time::DATE, snapshot) AS repeats
    FROM traffic WHERE camera_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT camera_id, event_date, count(*) AS events, count(*) FILTER (state = 'missing') AS missing,
    count(*) FILTER (state = 'corrupt') AS corrupt,
    coalesce(sum(length(rtrim(snapshot, '=')) * 6 // 8) FILTER (state = 'sound'), 0)::BIGINT
        AS decoded_bytes,
    count(DISTINCT snapshot) FILTER (state = 'sound') AS distinct_pictures,
    coalesce(max(repeats) FILTER (state = 'sound'), 0) AS max_repeats
FROM judged GROUP BY ALL
