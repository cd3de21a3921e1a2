WITH RECURSIVE levels(part_key, hops, via) USING KEY (part_key) AS (
    (SELECT part_key, 0, NULL::VARCHAR FROM audiences ORDER BY users DESC, part_key LIMIT 1)
    UNION ALL
    SELECT key2, min(l.hops) + 1, min(key1)
    FROM levels l
    JOIN keyed_links ON key1 = l.part_key
    ANTI JOIN recurring.levels seen ON seen.part_key = key2
    GROUP BY key2
)
SELECT part_key, hops, via FROM levels
