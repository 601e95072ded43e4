SELECT history_id, point_no, file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY begin_utc, history_id, point_no) - 1 AS seq,
    device_id, activity, begin_utc, end_utc, begin_local, end_local, longitude, latitude
FROM built_track
