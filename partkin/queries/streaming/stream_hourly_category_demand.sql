SELECT date_trunc('hour', search_ts) AS hour_start, category, count(*) AS searches,
       count(DISTINCT visitor) AS users, count(DISTINCT nullif(part_key, '')) AS parts_searched
FROM searches WHERE NOT is_late GROUP BY hour_start, category
