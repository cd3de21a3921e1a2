WITH paused AS (
    SELECT *, search_ts - lag(search_ts) OVER (PARTITION BY visitor ORDER BY search_ts) AS pause
    FROM searches WHERE NOT is_late
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY visitor ORDER BY search_ts) AS session_number
    FROM paused
)
SELECT ct_remote_address, ct_user_agent,
       min(search_ts) AS session_start, max(search_ts) AS session_end,
       count(*) AS searches, count(DISTINCT nullif(part_key, '')) AS parts_searched
FROM numbered GROUP BY ct_remote_address, ct_user_agent, session_number
