SELECT event_id, device_id, event_time, lat_lon, numbers['speed'] AS speed,
    doc ->> 'direction' AS direction, doc ->> 'make' AS make, doc ->> 'model' AS model, model_year,
    doc ->> 'fuelType' AS fuel_type
FROM messages WHERE topic = 'vehicle_data'
