SELECT line_id, status, part1, part2, weight, category1, category2
FROM link_lines LEFT JOIN delivered_links USING (line_id)
