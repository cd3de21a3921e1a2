WITH dated AS (
    SELECT part_key, visitor, date_trunc('month', search_ts)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY part_key, visitor) AS first_month
    FROM keyed_searches
),
months AS (
    SELECT part_key, month_start, count(DISTINCT visitor) AS users,
           count(DISTINCT visitor) FILTER (month_start = first_month) AS new_users
    FROM dated GROUP BY ALL
)
SELECT m.*, m.users - coalesce(p.users, 0) AS users_change
FROM months m
LEFT JOIN months p ON p.part_key = m.part_key AND p.month_start + INTERVAL 1 MONTH = m.month_start
