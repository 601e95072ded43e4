WITH cells AS (
    SELECT history_id, device_id, cell_lat, cell_lon, count(*) OVER (PARTITION BY history_id) AS size
    FROM paths JOIN path_points USING (history_id) GROUP BY history_id, device_id, cell_lat, cell_lon
    QUALIFY size >= 5
)
SELECT a.history_id AS history_a, b.history_id AS history_b, count(*)::INT AS shared_cells,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM cells a JOIN cells b USING (cell_lat, cell_lon)
WHERE a.history_id < b.history_id AND a.device_id <> b.device_id
GROUP BY history_a, history_b, a.size, b.size HAVING similarity >= 0.7
