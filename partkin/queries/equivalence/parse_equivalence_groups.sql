WITH lists AS (SELECT line_id, list(member ORDER BY member) AS keys FROM group_members GROUP BY ALL)
SELECT line_id, group_id, status, coalesce(keys, []) AS members
FROM group_lines LEFT JOIN lists USING (line_id)
