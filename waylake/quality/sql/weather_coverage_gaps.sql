WITH needed AS (
    SELECT point_id, cell_lat, cell_lon,
        unnest(generate_series(date_trunc('hour', begin_utc), end_utc, INTERVAL 1 HOUR)) AS hour_utc
    FROM usable_points WHERE end_utc >= begin_utc
), missing AS (
    SELECT *, hour_utc - to_hours(dense_rank() OVER (PARTITION BY cell_lat, cell_lon ORDER BY hour_utc)) AS run
    FROM needed ANTI JOIN weather_hourly USING (cell_lat, cell_lon, hour_utc)
)
SELECT cell_lat, cell_lon, min(hour_utc) AS first_hour, max(hour_utc) AS last_hour,
    count(DISTINCT hour_utc) AS hours, count(DISTINCT point_id) AS points
FROM missing GROUP BY cell_lat, cell_lon, run
