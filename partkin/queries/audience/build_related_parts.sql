WITH linked AS (
    SELECT a.part_key AS part1, b.part_key AS part2, count(DISTINCT visitor)::INTEGER AS weight
    FROM keyed_searches a JOIN keyed_searches b USING (visitor)
    WHERE a.part_key <> b.part_key
      AND b.search_ts BETWEEN a.search_ts AND a.search_ts + INTERVAL 30 MINUTE
    GROUP BY a.part_key, b.part_key
),
usual AS (
    SELECT part_key, category FROM keyed_searches WHERE category <> '' GROUP BY part_key, category
    QUALIFY row_number() OVER (PARTITION BY part_key ORDER BY count(*) DESC, category) = 1
)
SELECT linked.*, coalesce(a.category, '') AS category1, coalesce(b.category, '') AS category2
FROM linked LEFT JOIN usual a ON a.part_key = part1 LEFT JOIN usual b ON b.part_key = part2
