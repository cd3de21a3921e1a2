WITH parts AS (
    SELECT category, part_key, count(DISTINCT visitor) AS users FROM keyed_searches GROUP BY ALL
),
totals AS (SELECT category, count(DISTINCT visitor) AS total FROM keyed_searches GROUP BY ALL)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY users DESC, part_key))::INTEGER AS place,
       part_key, users, users / total AS reach
FROM parts JOIN totals USING (category) QUALIFY place <= 10
