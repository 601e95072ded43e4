WITH hours AS (
    SELECT *, timezone('America/New_York', timezone('UTC', hour_utc))::DATE AS local_date,
        coalesce(isfinite(precipitation) AND precipitation > 0, false) AS wet,
        CASE WHEN isfinite(wind_direction_10m) THEN radians(wind_direction_10m) END AS bearing,
        hour_utc - to_hours(row_number() OVER (PARTITION BY cell_lat, cell_lon, wet ORDER BY hour_utc)) AS spell
    FROM weather_hourly
), counted AS (
    SELECT *, count(weather_code) OVER (PARTITION BY cell_lat, cell_lon, local_date, weather_code) AS alike,
        count(*) FILTER (wet) OVER (PARTITION BY cell_lat, cell_lon, local_date, spell) AS wet_hours
    FROM hours
)
SELECT cell_lat, cell_lon, local_date, count(*) AS hours,
    min(temperature_2m) FILTER (isfinite(temperature_2m)) AS min_temperature,
    max(temperature_2m) FILTER (isfinite(temperature_2m)) AS max_temperature,
    sum(precipitation) FILTER (isfinite(precipitation)) AS total_precipitation,
    CASE WHEN sqrt(avg(sin(bearing)) ^ 2 + avg(cos(bearing)) ^ 2) >= 0.000001
        THEN round((degrees(atan2(avg(sin(bearing)), avg(cos(bearing)))) + 360) % 360, 2) % 360
        END AS wind_direction,
    first(weather_code ORDER BY alike DESC, weather_code) AS weather_code,
    max(wet_hours) AS longest_wet_hours
FROM counted GROUP BY ALL
