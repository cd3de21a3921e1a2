WITH filed AS (
    SELECT part_key, list(level1 ORDER BY n DESC, level1) AS classes
    FROM (SELECT part_key, level1, count(*) AS n FROM keyed_catalog GROUP BY ALL)
    WHERE level1 IS NOT NULL GROUP BY part_key
)
SELECT key1 AS part1, key2 AS part2, a.classes[1] AS class1, b.classes[1] AS class2
FROM equivalents JOIN filed a ON a.part_key = key1 JOIN filed b ON b.part_key = key2
WHERE key1 < key2 AND NOT list_has_any(a.classes, b.classes)
