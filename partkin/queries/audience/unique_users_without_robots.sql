WITH robots AS (
    SELECT visitor FROM searches
    GROUP BY visitor, date_trunc('hour', search_ts) HAVING count(DISTINCT part_number) > 25
    UNION
    SELECT visitor FROM searches WHERE regexp_matches(lower(ct_user_agent), 'bot|crawler|spider')
)
SELECT part_number,
       count(DISTINCT visitor) FILTER (NOT is_robot) AS human_users,
       count(DISTINCT visitor) FILTER (is_robot) AS robot_users,
       count(*) FILTER (NOT is_robot) AS human_searches,
       count(*) FILTER (is_robot) AS robot_searches
FROM (SELECT *, visitor IN (SELECT * FROM robots) AS is_robot FROM searches)
GROUP BY part_number
