WITH firsts AS (
    SELECT part1, part2, min(delivery_date) AS first_date
    FROM delivered_links ANTI JOIN links USING (part1, part2) GROUP BY ALL
)
SELECT delivery_date, count(*) AS lines,
       count(*) FILTER (status = 'short_row') AS short_rows,
       count(*) FILTER (status = 'bad_weight') AS bad_weights,
       count(DISTINCT (part1, part2)) FILTER (first_date = delivery_date) AS new_links,
       count(DISTINCT (part1, part2)) FILTER (status = 'ok') - new_links AS revised_links
FROM link_lines
LEFT JOIN delivered_links USING (line_id, delivery_date)
LEFT JOIN firsts USING (part1, part2)
GROUP BY delivery_date
