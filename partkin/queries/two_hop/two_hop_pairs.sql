SELECT part1, part2, weight FROM two_hop
