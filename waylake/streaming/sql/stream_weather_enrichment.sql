WITH placed AS (
    -- Summer time holds if it reads back as the same wall clock, and winter time otherwise.
    SELECT message_id, device_id, floor(latitude * 10) AS cell_lat, floor(longitude * 10) AS cell_lon,
        date_trunc('hour', event_time) + to_hours(CASE event_time
            WHEN timezone('America/New_York', timezone('UTC', event_time + INTERVAL 4 HOUR)) THEN 4
            ELSE 5 END) AS hour_utc
    FROM messages JOIN places ON places.lat_lon = location_json
    WHERE topic = 'vehicle_data' AND event_time IS NOT NULL
)
SELECT message_id, device_id, hour_utc, temperature_2m AS temperature, precipitation,
    description AS weather_type, coalesce(vehicle_type, 'private') AS vehicle_type
FROM placed LEFT JOIN weather_hourly USING (cell_lat, cell_lon, hour_utc)
    LEFT JOIN weather_codes USING (weather_code) LEFT JOIN vehicles USING (device_id)
