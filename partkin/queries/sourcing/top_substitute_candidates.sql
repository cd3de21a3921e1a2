WITH pairs AS (
    SELECT key1, key2, max(weight) AS top_weight
    FROM keyed_links ANTI JOIN equivalents USING (key1, key2)
    WHERE key1 <> key2 AND weight > 0 AND category1 <> '' AND category1 = category2 GROUP BY ALL
)
SELECT key1 AS part_key,
       (row_number() OVER (PARTITION BY key1 ORDER BY top_weight DESC, key2))::INTEGER AS place,
       key2 AS candidate, top_weight AS weight
FROM pairs QUALIFY place <= 5
