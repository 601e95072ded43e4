SELECT device_id, count(*) AS pairs, avg(g.speed - v.speed) AS mean_bias,
    sqrt(avg((g.speed - v.speed) ^ 2)) AS rms_diff,
    CASE WHEN count(DISTINCT v.speed) > 1 AND count(DISTINCT g.speed) > 1
        THEN corr(v.speed, g.speed) END AS correlation,
    count(*) FILTER (lower(v.direction) <> lower(g.direction)) AS direction_mismatches
FROM (SELECT DISTINCT ON (device_id, event_time) * FROM vehicle
      WHERE plausible ORDER BY event_id) v
    JOIN (SELECT DISTINCT ON (device_id, event_time) * FROM gps
          WHERE plausible ORDER BY event_id) g USING (device_id, event_time)
GROUP BY device_id
