SELECT zoom::INT AS zoom, least(floor(2 ^ zoom * (longitude + 180) / 360), 2 ^ zoom - 1)::INT AS tile_x,
    floor(2 ^ zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
    count(*) AS events, count(DISTINCT device_id) AS devices,
    avg(speed) FILTER (plausible) AS avg_speed
FROM (SELECT *, unnest(range(6, 17)) AS zoom FROM vehicle JOIN places USING (lat_lon))
WHERE abs(latitude) <= 85.05 GROUP BY ALL
