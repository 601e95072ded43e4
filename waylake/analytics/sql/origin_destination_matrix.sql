WITH trips AS (
    SELECT * FROM paths WHERE device_id IS NOT NULL AND seconds > 0
    QUALIFY history_id = max(history_id) OVER (PARTITION BY device_id, begin_utc)
)
SELECT floor(points[1].lat * 100)::INT AS origin_lat, floor(points[1].lon * 100)::INT AS origin_lon,
    floor(points[-1].lat * 100)::INT AS dest_lat, floor(points[-1].lon * 100)::INT AS dest_lon,
    activity, count(*) AS trips, count(DISTINCT device_id) AS devices,
    avg(seconds / 60) AS mean_minutes, avg(km) AS mean_km
FROM trips JOIN path_lengths USING (history_id) GROUP BY ALL
