WITH depths AS (
    SELECT key1, key2,
           max(CASE WHEN a.part_key IS NULL OR b.part_key IS NULL THEN -1
                    WHEN a.level1 = b.level1 AND a.level2 = b.level2 AND a.level3 = b.level3 THEN 3
                    WHEN a.level1 = b.level1 AND a.level2 = b.level2 THEN 2
                    WHEN a.level1 = b.level1 THEN 1
                    ELSE 0 END) AS shared_depth
    FROM keyed_links
    LEFT JOIN keyed_catalog a ON a.part_key = key1
    LEFT JOIN keyed_catalog b ON b.part_key = key2
    WHERE key1 <> key2 GROUP BY key1, key2
)
SELECT shared_depth, count(*) AS pairs, count(mark) AS known_pairs,
       known_pairs / pairs AS known_rate
FROM depths LEFT JOIN key_marks USING (key1, key2) GROUP BY shared_depth
