SELECT part1, part2, weight, category1, category2, delivery_date FROM current_links
