WITH points AS (
    SELECT *, end_local::DATE AS event_date FROM built_track
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), hours AS (
    SELECT history_id, point_no, temperature_2m, weather_code
    FROM points JOIN weather_hourly
        ON cell_lat = floor(latitude * 10) AND cell_lon = floor(longitude * 10)
        AND hour_utc BETWEEN date_trunc('hour', begin_utc) AND end_utc
), means AS (
    SELECT history_id, point_no, avg(temperature_2m) AS temperature
    FROM hours WHERE isfinite(temperature_2m) GROUP BY ALL
), commonest AS (
    SELECT history_id, point_no, weather_code FROM hours WHERE weather_code IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY history_id, point_no ORDER BY count(*) DESC, weather_code) = 1
), enriched AS (
    SELECT *, count(description) OVER (PARTITION BY device_id, event_date, description) AS alike
    FROM points LEFT JOIN means USING (history_id, point_no)
        LEFT JOIN commonest USING (history_id, point_no) LEFT JOIN weather_codes USING (weather_code)
)
SELECT device_id, event_date, count(*) AS points, 5 * count(*) AS events,
    min(end_local) AS first_time, max(end_local) AS last_time, avg(temperature) AS avg_temperature,
    first(description ORDER BY alike DESC, description) AS top_weather
FROM enriched GROUP BY ALL
