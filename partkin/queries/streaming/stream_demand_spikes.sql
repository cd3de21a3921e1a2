WITH daily AS (
    SELECT part_key, search_ts::DATE AS search_day, count(DISTINCT visitor) AS users
    FROM keyed_searches WHERE NOT is_late GROUP BY ALL
)
SELECT d.part_key, d.search_day, d.users, coalesce(sum(p.users), 0)::BIGINT AS week_before
FROM daily d
LEFT JOIN daily p ON p.part_key = d.part_key AND d.search_day - p.search_day BETWEEN 1 AND 7
WHERE d.users >= 5 GROUP BY d.part_key, d.search_day, d.users HAVING d.users > week_before
