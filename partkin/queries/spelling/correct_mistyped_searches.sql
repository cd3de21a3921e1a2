-- One change leaves either the first or the last half of the searched key as it is.
WITH unlisted AS (
    SELECT part_key AS searched_key, users, length(part_key) // 2 AS half
    FROM audiences ANTI JOIN keyed_catalog USING (part_key)
),
halves AS (
    SELECT part_key, coalesce(users, 0) AS audience,
           unnest([(length(part_key) - 1) // 2, (length(part_key) + 1) // 2]) AS half
    FROM (SELECT DISTINCT part_key FROM keyed_catalog) LEFT JOIN audiences USING (part_key)
),
alike AS (
    SELECT searched_key, part_key, audience
    FROM unlisted u JOIN halves h ON left(searched_key, u.half) = left(part_key, h.half)
    UNION
    SELECT searched_key, part_key, audience
    FROM unlisted u JOIN halves h ON right(searched_key, u.half) = right(part_key, h.half)
),
near AS (SELECT * FROM alike WHERE levenshtein(searched_key, part_key) = 1)
SELECT searched_key, users, count(part_key) AS candidates,
       first(part_key ORDER BY audience DESC, part_key) AS suggestion
FROM unlisted LEFT JOIN near USING (searched_key) GROUP BY searched_key, users
