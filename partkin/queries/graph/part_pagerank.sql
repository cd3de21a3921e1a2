WITH RECURSIVE arcs AS (
    SELECT key1, key2, max(weight) / sum(max(weight)) OVER (PARTITION BY key1) AS portion
    FROM keyed_links WHERE key1 <> key2 AND weight > 0 GROUP BY key1, key2
),
parts AS (
    SELECT part_key, count(*) OVER () AS n, part_key NOT IN (SELECT key1 FROM arcs) AS is_sink
    FROM (SELECT key1 AS part_key FROM arcs UNION SELECT key2 FROM arcs)
),
flows AS (SELECT * FROM arcs UNION ALL SELECT part_key, part_key, 0 FROM parts),
scores(iteration, part_key, score) AS (
    SELECT 0, part_key, 1 / n FROM parts
    UNION ALL
    SELECT iteration + 1, key2,
           0.15 / n + 0.85 * (
               sum(score * portion)
               + sum(sum(CASE WHEN is_sink AND key1 = key2 THEN score ELSE 0 END)) OVER () / n
           )
    FROM scores JOIN flows ON key1 = scores.part_key JOIN parts ON parts.part_key = key2
    WHERE iteration < 20 GROUP BY iteration, key2, n
)
SELECT part_key, score FROM scores WHERE iteration = 20
