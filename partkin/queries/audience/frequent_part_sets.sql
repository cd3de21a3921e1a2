WITH baskets AS (
    SELECT DISTINCT visitor, date_trunc('hour', search_ts) AS clock_hour, part_key
    FROM keyed_searches
),
pairs AS (
    SELECT visitor, clock_hour, a.part_key || ' ' || b.part_key AS part_keys, b.part_key AS last_key
    FROM baskets a JOIN baskets b USING (visitor, clock_hour) WHERE a.part_key < b.part_key
),
held AS (
    SELECT visitor, part_keys, 2 AS set_size FROM pairs
    UNION ALL
    SELECT visitor, part_keys || ' ' || part_key, 3
    FROM pairs JOIN baskets USING (visitor, clock_hour) WHERE last_key < part_key
)
SELECT part_keys, set_size, count(DISTINCT visitor) AS users
FROM held GROUP BY part_keys, set_size HAVING users >= 5
