WITH entries AS (
    SELECT part_number, manufacturer,
           max([ihs_class, ihs_category, sub_category]) FILTER (NOT is_next) AS old_path,
           max([ihs_class, ihs_category, sub_category]) FILTER (is_next) AS new_path,
           coalesce(new_path, old_path) AS shown
    FROM both_catalogs GROUP BY part_number, manufacturer
)
SELECT part_number, manufacturer,
       shown[1] AS ihs_class, shown[2] AS ihs_category, shown[3] AS sub_category,
       CASE WHEN old_path IS NULL THEN 'added'
            WHEN new_path IS NULL THEN 'removed'
            WHEN old_path <> new_path THEN 'changed'
            ELSE 'unchanged' END AS status
FROM entries
