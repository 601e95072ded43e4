WITH versions AS (
    FROM history WHERE device_id IS NOT NULL AND begin_utc IS NOT NULL
    QUALIFY history_id = max(history_id) OVER (PARTITION BY device_id, begin_utc, file_id)
)
SELECT b.device_id, b.begin_utc, a.history_id AS replaced_history_id, b.history_id,
    a.end_utc IS DISTINCT FROM b.end_utc AS end_changed,
    a.activity IS DISTINCT FROM b.activity AS activity_changed,
    a.distance IS DISTINCT FROM b.distance AS distance_changed,
    (a.place_name, a.address, a.latitude, a.longitude)
        IS DISTINCT FROM (b.place_name, b.address, b.latitude, b.longitude) AS place_changed,
    a.path_coordinates IS DISTINCT FROM b.path_coordinates AS path_changed
FROM versions b ASOF JOIN versions a
    ON a.device_id = b.device_id AND a.begin_utc = b.begin_utc AND b.file_id > a.file_id
WHERE end_changed OR activity_changed OR distance_changed OR place_changed OR path_changed
