WITH own AS (
    SELECT *, floor(latitude * 10)::INT AS cell_lat, floor(longitude * 10)::INT AS cell_lon,
        date_trunc('hour', earlier_utc) AS hour_utc,
        [if(isfinite(x), x, NULL)
         FOR x IN [temperature, humidity, precipitation, wind_speed, wind_direction]] AS sent
    FROM weather JOIN places USING (lat_lon) JOIN instants USING (event_time)
), completed AS (
    SELECT event_id, event_time, sent,
        [coalesce(sent[i], if(isfinite(x), x, NULL)) FOR x, i IN [temperature_2m,
            relative_humidity_2m, archive.precipitation, wind_speed_10m, wind_direction_10m]] AS best
    FROM own JOIN weather_hourly archive USING (cell_lat, cell_lon, hour_utc)
)
SELECT event_id, event_time, best[1] AS temperature, best[2] AS humidity, best[3] AS precipitation,
    best[4] AS wind_speed, best[5] AS wind_direction,
    (list_count(best) - list_count(sent))::INT AS filled
FROM completed WHERE filled > 0
