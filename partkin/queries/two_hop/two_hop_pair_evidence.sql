WITH members AS (
    SELECT bridge, member, coalesce(weight, 0) AS weight, count(*) OVER (PARTITION BY bridge) AS n
    FROM keyed_bridge_members
)
SELECT a.member AS part1, b.member AS part2, count(*) AS bridges,
       sum(least(a.weight, b.weight))::BIGINT AS strength, sum(1 / ln(a.n)) AS rarity_score,
       bool_or(key1 IS NOT NULL) AS is_equivalent
FROM members a
JOIN members b ON a.bridge = b.bridge AND a.member < b.member
LEFT JOIN equivalents ON key1 = a.member AND key2 = b.member
GROUP BY a.member, b.member
