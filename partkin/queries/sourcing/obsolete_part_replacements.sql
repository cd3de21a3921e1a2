WITH parts AS (
    SELECT part_key, coalesce(users, 0) AS audience,
           bool_or(lifecycle IN ('new', 'active')) AS is_made
    FROM keyed_catalog LEFT JOIN audiences USING (part_key)
    WHERE lifecycle IN ('new', 'active', 'last orders', 'retired') GROUP BY ALL
),
options AS (SELECT key1, key2, audience FROM known JOIN parts ON part_key = key2 WHERE is_made)
SELECT part_key, p.audience AS users, count(key2) AS replacements,
       first(key2 ORDER BY o.audience DESC, key2) AS best_replacement
FROM parts p LEFT JOIN options o ON key1 = part_key
WHERE NOT is_made GROUP BY part_key, p.audience
