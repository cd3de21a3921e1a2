SELECT category, part_number, count(DISTINCT visitor) AS users, count(*) AS searches,
       min(search_ts) AS first_seen, max(search_ts) AS last_seen
FROM searches GROUP BY category, part_number
