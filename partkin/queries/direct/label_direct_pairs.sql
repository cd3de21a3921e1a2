SELECT part1, part2, weight, category1, category2, isfff FROM direct_pairs
