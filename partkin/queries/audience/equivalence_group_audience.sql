WITH totals AS (
    SELECT line_id, count(DISTINCT member) AS members, count(DISTINCT visitor) AS users
    FROM group_members LEFT JOIN visits ON part_key = member
    WHERE member <> '' GROUP BY line_id
),
leaders AS (
    SELECT line_id, first(member ORDER BY users DESC, member) AS top_member, max(users) AS top_users
    FROM group_members JOIN audiences ON part_key = member GROUP BY line_id
)
SELECT line_id, coalesce(members, 0) AS members, coalesce(users, 0) AS users, top_member,
       coalesce(top_users, 0) AS top_users
FROM group_lines LEFT JOIN totals USING (line_id) LEFT JOIN leaders USING (line_id)
WHERE status = 'ok'
