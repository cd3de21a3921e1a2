SELECT part1, part2, weight, isfff, coalesce(manufacturer, '#####') AS manu1
FROM direct_pairs LEFT JOIN number_makers ON part_number = part1
WHERE weight <= 10000
