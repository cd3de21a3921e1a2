WITH RECURSIVE ties AS (
    SELECT key1, key2 FROM equivalents
    UNION
    SELECT part1, part2 FROM group_pairs WHERE part1 <> '' AND part2 <> ''
),
parts AS (
    SELECT member AS part_key FROM group_members
    UNION SELECT key1 FROM listed
    UNION SELECT key2 FROM listed
),
reached(origin, part_key) AS (
    SELECT part_key, part_key FROM parts WHERE part_key <> ''
    UNION
    SELECT origin, key2 FROM reached JOIN ties ON key1 = part_key WHERE key2 > origin
)
SELECT part_key, class_key, count(*) OVER (PARTITION BY class_key) AS class_size
FROM (SELECT part_key, min(origin) AS class_key FROM reached GROUP BY part_key)
