SELECT depth,
       CASE WHEN depth >= 1 THEN c.ihs_class ELSE '' END AS ihs_class,
       CASE WHEN depth >= 2 THEN c.ihs_category ELSE '' END AS ihs_category,
       CASE WHEN depth >= 3 THEN c.sub_category ELSE '' END AS sub_category,
       count(*) AS records, count(DISTINCT part_key) AS part_count,
       count(DISTINCT maker) AS maker_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM keyed_catalog) c
GROUP BY 1, 2, 3, 4
