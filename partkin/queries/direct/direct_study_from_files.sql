SELECT key1 AS part1, key2 AS part2, weight, coalesce(mark, 'N') AS isfff,
       coalesce(a.manufacturer, '#####') AS manu1, coalesce(b.manufacturer, '#####') AS manu2
FROM delivered_links
LEFT JOIN stored_marks USING (key1, key2)
LEFT JOIN next_number_makers a ON a.part_number = key1
LEFT JOIN next_number_makers b ON b.part_number = key2
WHERE starts_inside AND ends_inside AND weight <= 10000
