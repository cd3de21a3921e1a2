SELECT part1, part2, weight, isfff FROM direct_pairs
