WITH linked AS (SELECT key1 AS part_key FROM links UNION SELECT key2 FROM links),
counts AS (
    SELECT part_key,
           count(DISTINCT manufacturer) FILTER (part_number = part_key) AS makers_found,
           count(DISTINCT manufacturer) AS makers_possible
    FROM linked
    LEFT JOIN number_makers ON part_key = regexp_replace(part_number, '[^A-Z0-9]', '', 'g')
    WHERE part_key <> '' GROUP BY part_key
)
SELECT *, CASE WHEN makers_possible = 0 THEN 'unlisted'
               WHEN makers_found = 0 THEN 'missed'
               WHEN makers_found < makers_possible THEN 'partial'
               ELSE 'complete' END AS status
FROM counts
