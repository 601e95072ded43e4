WITH readings AS (
    SELECT *, floor(latitude * 10)::INT AS cell_lat, floor(longitude * 10)::INT AS cell_lon,
        date_trunc('hour', earlier_utc) AS hour_utc
    FROM weather JOIN places USING (lat_lon) JOIN instants USING (event_time)
    WHERE isfinite(temperature)
), differences AS (
    SELECT cell_lat, cell_lon, event_time::DATE AS event_date,
        if(isfinite(temperature_2m), temperature - temperature_2m, NULL) AS difference
    FROM readings LEFT JOIN weather_hourly USING (cell_lat, cell_lon, hour_utc)
)
SELECT cell_lat, cell_lon, event_date, count(*) AS readings, count(difference) AS compared,
    avg(difference) AS mean_bias, sqrt(avg(difference ** 2)) AS rms_diff
FROM differences GROUP BY ALL
