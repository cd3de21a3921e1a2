WITH sole AS (
    SELECT part_key, min(maker) AS manufacturer
    FROM key_makers GROUP BY part_key HAVING count(*) = 1
)
SELECT part_key, manufacturer,
       (SELECT count(*) FROM equivalents WHERE key1 = sole.part_key) AS equivalents, users
FROM sole JOIN audiences USING (part_key)
WHERE NOT EXISTS (
    SELECT 1 FROM equivalents JOIN key_makers other ON other.part_key = key2
    WHERE key1 = sole.part_key AND other.maker <> sole.manufacturer
)
