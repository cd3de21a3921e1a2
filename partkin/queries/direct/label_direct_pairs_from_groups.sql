SELECT part1, part2, weight, category1, category2, coalesce(mark, 'N') AS isfff
FROM direct_pairs LEFT JOIN group_marks USING (part1, part2)
