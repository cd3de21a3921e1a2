WITH maker_lists AS (
    SELECT part_key, list(maker ORDER BY maker) AS makers FROM key_makers GROUP BY ALL
)
SELECT key1 AS part_key,
       (row_number() OVER (PARTITION BY key1 ORDER BY a.users DESC NULLS LAST, key2))::INTEGER
           AS place,
       key2 AS alternative, coalesce(a.users, 0) AS users, coalesce(makers, []) AS manufacturers
FROM known LEFT JOIN audiences a ON a.part_key = key2 LEFT JOIN maker_lists m ON m.part_key = key2
QUALIFY place <= 3
