WITH texts AS (
    SELECT part_key, part_number, count(*) AS n
    FROM (
        SELECT part_key, part_number FROM log_rows
        UNION ALL SELECT key1, part1 FROM links
        UNION ALL SELECT key2, part2 FROM links
    )
    WHERE part_key <> '' GROUP BY ALL
)
SELECT part_key, sum(n)::BIGINT AS occurrences, count(*) AS spellings,
       first(part_number ORDER BY n DESC, part_number) AS usual_spelling
FROM texts GROUP BY part_key
