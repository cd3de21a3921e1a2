WITH curve AS (
    SELECT DISTINCT weight AS max_weight, count(*) OVER upto AS kept_rows,
           count(nullif(isfff, 'N')) OVER upto AS kept_matches
    FROM direct_pairs WHERE weight IS NOT NULL
    WINDOW upto AS (ORDER BY weight)
)
SELECT *, kept_matches / kept_rows AS match_rate,
       kept_matches / nullif(max(kept_matches) OVER (), 0) AS recall
FROM curve
