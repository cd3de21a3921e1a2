WITH RECURSIVE pairs AS (
    SELECT DISTINCT key1, key2 FROM keyed_links
    WHERE starts_inside AND ends_inside AND key1 <> key2
),
chains(key1, key2, chain_length) USING KEY (key1, key2) AS (
    SELECT DISTINCT key1, key1, 0 FROM pairs
    UNION ALL
    SELECT DISTINCT c.key1, e.key2, c.chain_length + 1
    FROM chains c
    JOIN equivalents e ON e.key1 = c.key2
    ANTI JOIN recurring.chains seen ON seen.key1 = c.key1 AND seen.key2 = e.key2
)
SELECT key1 AS part1, key2 AS part2,
       CASE WHEN mark = 'Y' THEN 'listed'
            WHEN chain_length = 1 THEN 'reversed'
            WHEN chain_length > 1 THEN 'chained'
            ELSE 'none' END AS evidence,
       chain_length
FROM pairs LEFT JOIN chains USING (key1, key2) LEFT JOIN key_marks USING (key1, key2)
