WITH answers AS (
    SELECT *, [doc -> 'hourly' -> name FOR name IN ['time', 'temperature_2m', 'relative_humidity_2m',
        'precipitation', 'weather_code', 'wind_speed_10m', 'wind_direction_10m']] AS arrays
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM weather_responses)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
        AND isfinite(latitude + longitude)
        AND json_type(doc, '$.utc_offset_seconds') IN ('BIGINT', 'UBIGINT')
), positions AS (
    SELECT *, unnest(range(json_array_length(arrays[1])::INT)) AS place FROM answers
    WHERE len([a FOR a IN arrays
        IF json_type(a) = 'ARRAY' AND json_array_length(a) = json_array_length(arrays[1])]) = 7
), fetched AS (
    SELECT floor(latitude * 10)::INT AS cell_lat, floor(longitude * 10)::INT AS cell_lon,
        try_strptime(arrays[1] ->> place, '%Y-%m-%dT%H:%M')
            - to_seconds((doc ->> 'utc_offset_seconds')::INT) AS hour_utc,
        [try_cast(json_extract(a, place)::VARCHAR AS DOUBLE) FOR a IN arrays] AS v, request_id
    FROM positions WHERE hour_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon, hour_utc
        ORDER BY fetched_at DESC, request_id DESC, place DESC) = 1
)
SELECT *, NULL::BIGINT AS request_id
FROM weather_hourly ANTI JOIN fetched USING (cell_lat, cell_lon, hour_utc)
UNION ALL
SELECT cell_lat, cell_lon, hour_utc, v[2], v[3], v[4],
    CASE WHEN v[5] = round(v[5]) THEN v[5]::BIGINT END, v[6], v[7], request_id
FROM fetched
