WITH steps AS (
    -- The bearing follows from the step's parts along the local axes east and north.
    SELECT a.history_id, b.point_no, a.lat <> b.lat OR a.lon <> b.lon AS moves,
        12742 * asin(list_distance(a.unit, b.unit) / 2) AS km,
        degrees(atan2(
            list_dot_product(b.unit, [-sin(radians(a.lon)), cos(radians(a.lon)), 0]),
            list_dot_product(b.unit, [-sin(radians(a.lat)) * cos(radians(a.lon)),
                -sin(radians(a.lat)) * sin(radians(a.lon)), cos(radians(a.lat))])
        )) AS bearing
    FROM path_points a JOIN path_points b
        ON a.history_id = b.history_id AND a.point_no + 1 = b.point_no
)
SELECT history_id, point_no::INT AS point_no, device_id, km * len(points) * 3600 / seconds AS speed,
    CASE WHEN moves THEN ['South', 'South-West', 'West', 'North-West', 'North', 'North-East',
        'East', 'South-East', 'South'][floor(bearing / 45 + 5.5)::INT] END AS direction
FROM steps JOIN paths USING (history_id) WHERE seconds > 0
