WITH reported AS (
    SELECT device_id, max(event_time) AS last_seen,
        first({make: make, model: model, model_year: model_year, fuel_type: lower(trim(fuel_type))}
            ORDER BY event_time DESC, event_id)
            FILTER (make || model || model_year || fuel_type IS NOT NULL) AS car
    FROM vehicle WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY device_id
)
SELECT device_id,
    CASE WHEN entry.device_id IS NULL THEN 'unregistered'
        WHEN last_seen IS NULL THEN 'silent'
        WHEN entry.make <> car.make OR entry.model <> car.model
            OR entry.model_year <> car.model_year OR lower(trim(entry.fuel_type)) <> car.fuel_type
        THEN 'other_car' END AS finding,
    last_seen, car.make, car.model, car.model_year, car.fuel_type
FROM reported FULL JOIN vehicles entry USING (device_id) WHERE finding IS NOT NULL
