SELECT point_id, device_id, begin_utc,
    max(end_utc) OVER (PARTITION BY device_id ORDER BY begin_utc, end_utc, point_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until,
    CASE WHEN begin_utc > covered_until THEN 'gap' ELSE 'overlap' END AS kind,
    abs(epoch(begin_utc - covered_until))::BIGINT AS seconds
FROM timed_points WHERE device_id IS NOT NULL AND end_utc >= begin_utc
QUALIFY begin_utc <> covered_until
