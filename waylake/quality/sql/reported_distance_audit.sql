SELECT history_id, device_id, distance, km * 1000 AS measured_metres,
    CASE WHEN NOT coalesce(isfinite(distance), false) THEN 'missing'
        WHEN measured_metres > 2 * distance AND measured_metres > distance + 500 THEN 'too_short'
        WHEN distance > 2 * measured_metres AND distance > measured_metres + 500 THEN 'too_long'
    END AS finding
FROM paths JOIN path_lengths USING (history_id) WHERE finding IS NOT NULL
