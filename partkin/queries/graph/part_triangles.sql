WITH closed AS (
    SELECT a.key1, count(*) AS n
    FROM neighbours a
    JOIN neighbours b ON b.key1 = a.key1 AND a.key2 < b.key2
    JOIN neighbours c ON c.key1 = a.key2 AND c.key2 = b.key2
    GROUP BY a.key1
)
SELECT key1 AS part_key, count(*) AS degree, coalesce(n, 0) AS triangles,
       2 * triangles / nullif(degree * (degree - 1), 0) AS clustering
FROM neighbours LEFT JOIN closed USING (key1) GROUP BY key1, n
