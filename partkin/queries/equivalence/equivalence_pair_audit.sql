SELECT l.key1 AS part1, l.key2 AS part2, count(*) AS stored_rows,
       count(*) FILTER (l.part1 = l.key1 AND l.part2 = l.key2) AS normalized_rows,
       bool_or(r.mark IS NOT NULL) AS has_reverse,
       CASE WHEN '' IN (l.key1, l.key2) THEN 'blank'
            WHEN l.key1 = l.key2 THEN 'self'
            ELSE 'pair' END AS kind
FROM listed l LEFT JOIN key_marks r ON r.key1 = l.key2 AND r.key2 = l.key1
GROUP BY l.key1, l.key2
