SELECT category1, category2, count(*) AS edge_rows, count(DISTINCT (key1, key2)) AS pairs,
       count(DISTINCT (key1, key2)) FILTER (mark = 'Y') AS known_pairs,
       known_pairs / pairs AS known_rate
FROM keyed_links LEFT JOIN key_marks USING (key1, key2)
GROUP BY category1, category2
