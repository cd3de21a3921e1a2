WITH pairs AS (
    SELECT key1, key2, max(weight) AS weight
    FROM keyed_links WHERE starts_inside AND ends_inside GROUP BY ALL
),
inside AS (
    SELECT part_key, count(DISTINCT visitor) AS users
    FROM keyed_searches WHERE category = 'Microcontrollers and Processors' GROUP BY ALL
)
SELECT key1 AS part1, key2 AS part2, weight,
       coalesce(a.users, 0) AS users1, coalesce(b.users, 0) AS users2,
       weight / sqrt(a.users * b.users) AS score, coalesce(mark, 'N') AS isfff
FROM pairs
LEFT JOIN key_marks USING (key1, key2)
LEFT JOIN inside a ON a.part_key = key1
LEFT JOIN inside b ON b.part_key = key2
