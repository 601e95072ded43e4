WITH hours AS (
    SELECT cell_lat, cell_lon,
        unnest(generate_series(min(hour_utc), max(hour_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM weather_hourly GROUP BY cell_lat, cell_lon
), series AS (
    SELECT *, unnest([1, 2, 3]) AS measure,
        unnest([temperature_2m, relative_humidity_2m, wind_speed_10m]) AS value
    FROM hours LEFT JOIN (SELECT *, true AS was_stored FROM weather_hourly)
        USING (cell_lat, cell_lon, hour_utc)
), framed AS (
    SELECT *, last_value(weather_code IGNORE NULLS) OVER forwards AS latest_code,
        last_value(CASE WHEN isfinite(value) THEN [epoch(hour_utc), value] END IGNORE NULLS)
            OVER forwards AS a,
        last_value(CASE WHEN isfinite(value) THEN [epoch(hour_utc), value] END IGNORE NULLS)
            OVER backwards AS b
    FROM series
    WINDOW forwards AS (PARTITION BY cell_lat, cell_lon, measure ORDER BY hour_utc),
        backwards AS (PARTITION BY cell_lat, cell_lon, measure ORDER BY hour_utc DESC)
), lines AS (
    SELECT *, CASE WHEN isfinite(value) THEN value
        ELSE a[2] + (b[2] - a[2]) * (epoch(hour_utc) - a[1]) / (b[1] - a[1]) END AS filled
    FROM framed
)
SELECT cell_lat, cell_lon, hour_utc, max(filled) FILTER (measure = 1) AS temperature_2m,
    max(filled) FILTER (measure = 2) AS relative_humidity_2m,
    max(filled) FILTER (measure = 3) AS wind_speed_10m, latest_code AS weather_code,
    was_stored IS NULL AS row_added
FROM lines GROUP BY ALL
