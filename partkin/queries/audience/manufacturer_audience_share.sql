WITH totals AS (SELECT category, count(DISTINCT visitor) AS total FROM keyed_searches GROUP BY ALL)
SELECT category, coalesce(maker, '#####') AS manufacturer, count(DISTINCT visitor) AS users,
       count(DISTINCT part_key) AS parts_searched, users / total AS share
FROM keyed_searches LEFT JOIN key_makers USING (part_key) JOIN totals USING (category)
GROUP BY category, manufacturer, total
