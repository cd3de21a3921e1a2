WITH filings AS (
    SELECT part_key, category, count(*) AS n
    FROM (
        SELECT part_key, category FROM log_rows
        UNION ALL SELECT key1, category1 FROM links
        UNION ALL SELECT key2, category2 FROM links
        UNION ALL SELECT part_key, level1 FROM clean_catalog
    )
    WHERE part_key <> '' AND category <> '' GROUP BY ALL
)
SELECT part_key, list(category ORDER BY category) AS categories,
       first(category ORDER BY n DESC, category) AS main_category,
       sum(n)::BIGINT AS mentions, (sum(n) - max(n))::BIGINT AS stray_mentions
FROM filings GROUP BY part_key HAVING count(*) > 1
