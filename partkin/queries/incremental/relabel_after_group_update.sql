SELECT part1, part2, isfff AS old_isfff, coalesce(mark, 'N') AS new_isfff, count(*) AS edge_rows
FROM direct_pairs LEFT JOIN group_marks USING (part1, part2)
WHERE old_isfff <> new_isfff GROUP BY ALL
