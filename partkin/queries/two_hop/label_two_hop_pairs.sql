SELECT key1 AS part1, key2 AS part2, weight, coalesce(mark, 'N') AS isfff
FROM two_hop LEFT JOIN key_marks USING (key1, key2)
