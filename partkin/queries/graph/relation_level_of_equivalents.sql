WITH pairs AS (SELECT key1 AS part1, key2 AS part2 FROM equivalents WHERE key1 < key2),
one_step AS (SELECT part1, part2, key2 AS reached FROM pairs JOIN neighbours ON key1 = part1),
two_steps AS (SELECT part1, part2, key2 AS reached FROM one_step JOIN neighbours ON key1 = reached),
walks AS (
    SELECT part1, part2, 1 AS relation_level FROM one_step WHERE reached = part2
    UNION ALL
    SELECT part1, part2, 2 FROM two_steps WHERE reached = part2
    UNION ALL
    SELECT part1, part2, 3 FROM two_steps JOIN neighbours ON key1 = reached AND key2 = part2
)
SELECT part1, part2, relation_level, count(relation_level) AS paths
FROM pairs LEFT JOIN walks USING (part1, part2) GROUP BY part1, part2, relation_level
QUALIFY row_number() OVER (PARTITION BY part1, part2 ORDER BY relation_level) = 1
