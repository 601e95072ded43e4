SELECT lower(trim(activity, ' ')) AS category, place_name, address, count(*) AS visits,
    count(DISTINCT device_id) AS devices, avg(seconds / 60) AS mean_minutes,
    quantile_cont(seconds / 60, 0.5) AS median_minutes, quantile_cont(seconds / 60, 0.9) AS p90_minutes,
    rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS visit_rank
FROM named_stays WHERE activity IS NOT NULL GROUP BY category, place_name, address
