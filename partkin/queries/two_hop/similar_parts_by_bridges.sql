WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY category, member) AS n
    FROM all_bridge_members QUALIFY n >= 2
)
SELECT a.category, a.member AS part1, b.member AS part2,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.category = b.category AND a.bridge = b.bridge AND a.member < b.member
GROUP BY a.category, a.member, b.member, a.n, b.n HAVING similarity >= 0.5
