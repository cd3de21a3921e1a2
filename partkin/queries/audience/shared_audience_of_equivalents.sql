WITH shared AS (
    SELECT key1, key2, count(*) AS n
    FROM equivalents
    JOIN visits a ON a.part_key = key1
    JOIN visits b ON b.part_key = key2 AND b.visitor = a.visitor
    GROUP BY ALL
)
SELECT key1 AS part1, key2 AS part2, coalesce(a.users, 0) AS users1,
       coalesce(b.users, 0) AS users2, coalesce(n, 0) AS shared_users,
       shared_users / nullif(users1 + users2 - shared_users, 0) AS overlap
FROM equivalents
LEFT JOIN shared USING (key1, key2)
LEFT JOIN audiences a ON a.part_key = key1
LEFT JOIN audiences b ON b.part_key = key2
WHERE key1 < key2
