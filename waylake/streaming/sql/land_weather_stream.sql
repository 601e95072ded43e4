SELECT event_id, device_id, lat_lon, event_time, numbers['temperature'] AS temperature,
    numbers['precipitation'] AS precipitation, numbers['windSpeed'] AS wind_speed,
    numbers['windDirection'] AS wind_direction, numbers['humidity'] AS humidity,
    doc ->> 'weatherType' AS weather_type, numbers['airQualityIndex'] AS air_quality_index
FROM messages WHERE topic = 'weather_data'
