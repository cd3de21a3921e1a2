SELECT part1, part2, group_id FROM group_pairs
