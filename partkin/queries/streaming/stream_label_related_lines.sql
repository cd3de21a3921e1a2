SELECT line_id, key1 AS part1, key2 AS part2, weight, coalesce(mark, 'N') AS isfff
FROM delivered_links LEFT JOIN stored_marks USING (key1, key2)
WHERE starts_inside AND ends_inside
