WITH demand AS (SELECT part_key, count(*) AS n FROM keyed_searches GROUP BY part_key),
catalogued AS (
    SELECT DISTINCT part_key, coalesce(n, 0) AS n
    FROM keyed_catalog LEFT JOIN demand USING (part_key)
),
unlisted AS (SELECT * FROM demand ANTI JOIN catalogued USING (part_key))
SELECT u.part_key AS searched_key, u.n AS searches, count(*) AS completions,
       first(c.part_key ORDER BY c.n DESC, c.part_key) AS best_completion
FROM unlisted u
JOIN catalogued c ON u.part_key[1] = c.part_key[1] AND starts_with(c.part_key, u.part_key)
GROUP BY u.part_key, u.n
