WITH days AS (
    SELECT *, unnest(generate_series(begin_utc::DATE - 1, end_utc::DATE, INTERVAL 1 DAY)) AS midnight
    FROM journey_points
), pieces AS (
    SELECT device_id, midnight::DATE AS local_date, lower(trim(activity, ' ')) AS activity,
        least(epoch(end_utc), epoch(timezone('America/New_York', midnight + INTERVAL 1 DAY)))
            - greatest(epoch(begin_utc), epoch(timezone('America/New_York', midnight))) AS piece
    FROM days
)
SELECT device_id, local_date, activity, sum(piece)::BIGINT AS seconds,
    sum(piece) / sum(sum(piece)) OVER (PARTITION BY device_id, local_date) AS share
FROM pieces WHERE piece > 0 GROUP BY device_id, local_date, activity
