SELECT a.cell_lat AS from_lat, a.cell_lon AS from_lon, b.cell_lat AS to_lat, b.cell_lon AS to_lon,
    count(*) AS crossings
FROM path_points a JOIN path_points b ON b.history_id = a.history_id AND b.point_no = a.point_no + 1
WHERE a.cell_lat <> b.cell_lat OR a.cell_lon <> b.cell_lon
GROUP BY ALL ORDER BY crossings DESC, from_lat, from_lon, to_lat, to_lon LIMIT 100
