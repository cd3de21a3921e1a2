SELECT part1, part2, weight, isfff,
       coalesce(a.manufacturer, '#####') AS manu1, coalesce(b.manufacturer, '#####') AS manu2
FROM direct_pairs
LEFT JOIN number_makers a ON a.part_number = part1
LEFT JOIN number_makers b ON b.part_number = part2
WHERE weight <= 10000
