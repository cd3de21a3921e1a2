WITH paths AS (
    SELECT part_key, ihs_class, ihs_category, sub_category, count(*) AS n,
           (ihs_class = '#####')::INTEGER + (ihs_category = '#####')::INTEGER
               + (sub_category = '#####')::INTEGER AS blanks
    FROM keyed_catalog GROUP BY ALL
),
maker_lists AS (SELECT part_key, list(maker ORDER BY maker) AS makers FROM key_makers GROUP BY ALL)
SELECT part_key, ihs_class, ihs_category, sub_category, coalesce(makers, []) AS manufacturers,
       (sum(n) OVER (PARTITION BY part_key))::BIGINT AS records,
       count(*) OVER (PARTITION BY part_key) AS paths
FROM paths LEFT JOIN maker_lists USING (part_key)
QUALIFY row_number() OVER (
    PARTITION BY part_key ORDER BY blanks, n DESC, ihs_class, ihs_category, sub_category
) = 1
