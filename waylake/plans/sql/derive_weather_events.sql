WITH hours AS (
    SELECT point_id, weather_hourly.*
    FROM usable_points JOIN weather_hourly USING (cell_lat, cell_lon)
    WHERE hour_utc BETWEEN date_trunc('hour', begin_utc) AND end_utc
), means AS (
    SELECT point_id, count(*) AS hours_matched,
        avg(temperature_2m) FILTER (isfinite(temperature_2m)) AS temperature,
        avg(precipitation) FILTER (isfinite(precipitation)) AS precipitation,
        avg(wind_speed_10m) FILTER (isfinite(wind_speed_10m)) AS wind_speed,
        avg(wind_direction_10m) FILTER (isfinite(wind_direction_10m)) AS wind_direction,
        avg(relative_humidity_2m) FILTER (isfinite(relative_humidity_2m)) AS humidity
    FROM hours GROUP BY point_id
), commonest AS (
    SELECT point_id, weather_code FROM hours WHERE weather_code IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY count(*) DESC, weather_code) = 1
)
SELECT point_id, id AS event_id, device_id, [latitude, longitude] AS lat_lon, event_time,
    coalesce(hours_matched, 0) AS hours_matched, temperature, precipitation, wind_speed,
    wind_direction, humidity, weather_code, description AS weather_type, air_quality_index
FROM usable_points JOIN point_ids USING (point_id) LEFT JOIN means USING (point_id)
    LEFT JOIN commonest USING (point_id) LEFT JOIN weather_codes USING (weather_code)
WHERE namespace = 'weather'
