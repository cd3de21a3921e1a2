WITH sources AS (
    SELECT part_key, maker FROM key_makers
    UNION
    SELECT key1, maker FROM equivalents JOIN key_makers ON part_key = key2
),
stranded AS (SELECT part_key FROM sources GROUP BY part_key HAVING count(*) = 1)
SELECT maker AS manufacturer, count(DISTINCT m.part_key) AS parts,
       count(DISTINCT s.part_key) AS stranded_parts, count(DISTINCT visitor) AS stranded_users
FROM key_makers m
LEFT JOIN stranded s ON s.part_key = m.part_key
LEFT JOIN visits v ON v.part_key = s.part_key
GROUP BY maker
