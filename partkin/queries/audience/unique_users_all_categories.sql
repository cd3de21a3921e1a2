SELECT part_number, count(DISTINCT visitor) AS cnt FROM log_rows GROUP BY part_number
