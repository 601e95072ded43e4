SELECT file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY begin_utc, history_id, point_no) - 1 AS record_no,
    nullif(activity, '') AS activity,
    printf('%s-%02d:00', begin_local::VARCHAR, hour(begin_utc - begin_local)) AS span_begin,
    printf('%s-%02d:00', end_local::VARCHAR, hour(end_utc - end_local)) AS span_end,
    longitude, latitude
FROM built_track
