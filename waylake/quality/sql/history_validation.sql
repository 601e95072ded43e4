SELECT history_id, file_id,
    CASE WHEN device_id IS NULL THEN 'no_device'
        WHEN seconds IS NULL THEN 'bad_time'
        WHEN seconds < 0 THEN 'reversed'
        WHEN longitude IS NOT NULL AND NOT on_globe THEN 'bad_position'
        WHEN longitude IS NULL AND coalesce(len(triples), 0) = 0 THEN 'no_path'
        WHEN longitude IS NULL AND history_id NOT IN (SELECT history_id FROM paths) THEN 'bad_path'
        WHEN history_id > min(history_id) OVER (PARTITION BY file_id, span_begin, span_end)
            THEN 'repeated' END AS reason
FROM history QUALIFY reason IS NOT NULL
