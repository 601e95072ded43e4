WITH described AS (
    SELECT device_id, event_time, make, model, model_year, lower(trim(fuel_type, ' ')) AS fuel
    FROM vehicle
    WHERE COLUMNS(['device_id', 'event_time', 'make', 'model', 'model_year', 'fuel_type']) IS NOT NULL
    QUALIFY event_id = min(event_id) OVER (PARTITION BY device_id, event_time)
), changes AS (
    SELECT *, (make, model, model_year, fuel) IS DISTINCT FROM lag((make, model, model_year, fuel))
        OVER (PARTITION BY device_id ORDER BY event_time) AS changed
    FROM described
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY device_id ORDER BY event_time) AS version_no
    FROM changes
)
SELECT device_id, version_no, make, model, model_year, fuel AS fuel_type,
    min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY device_id ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS events
FROM numbered GROUP BY device_id, version_no, make, model, model_year, fuel
