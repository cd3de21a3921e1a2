WITH daily AS (SELECT DISTINCT category, search_ts::DATE AS search_day, visitor FROM searches)
SELECT d.category, d.search_day,
       count(DISTINCT visitor) FILTER (v.search_day = d.search_day) AS users_1d,
       count(DISTINCT visitor) FILTER (v.search_day > d.search_day - 7) AS users_7d,
       count(DISTINCT visitor) AS users_30d
FROM (SELECT DISTINCT category, search_day FROM daily) d
JOIN daily v ON v.category = d.category AND v.search_day BETWEEN d.search_day - 29 AND d.search_day
GROUP BY d.category, d.search_day
