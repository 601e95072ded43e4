WITH answers AS (
    SELECT request_id, CASE WHEN json_type(doc, '$.hourly') = 'OBJECT' THEN doc -> 'hourly' END AS hourly
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM weather_responses)
), numbers AS (
    SELECT request_id, name, try_cast(unnest(json_extract(hourly -> name, '$[*]'))::VARCHAR AS DOUBLE) AS value
    FROM (SELECT *, unnest(json_keys(hourly)) AS name FROM answers)
), means AS (
    SELECT request_id,
        avg(value) FILTER (name = 'temperature_2m') AS temperature,
        avg(value) FILTER (name = 'relative_humidity_2m') AS humidity,
        avg(value) FILTER (name = 'precipitation') AS precipitation,
        avg(value) FILTER (name = 'wind_speed_10m') AS wind_speed,
        avg(value) FILTER (name = 'wind_direction_10m') AS wind_direction
    FROM numbers WHERE isfinite(value) GROUP BY request_id
), commonest AS (
    SELECT request_id, value::BIGINT AS weather_code FROM numbers
    WHERE name = 'weather_code' AND isfinite(value) AND value = round(value) GROUP BY request_id, value
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, value) = 1
)
SELECT request_id, hourly IS NOT NULL AS readable,
    CASE WHEN json_type(hourly, '$.time') = 'ARRAY'
        THEN json_array_length(hourly, '$.time')::INT END AS hour_count,
    temperature, humidity, precipitation, wind_speed, wind_direction, weather_code,
    description AS weather_type
FROM answers LEFT JOIN means USING (request_id) LEFT JOIN commonest USING (request_id)
    LEFT JOIN weather_codes USING (weather_code)
