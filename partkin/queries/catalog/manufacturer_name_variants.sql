WITH spellings AS (
    SELECT maker, count(*) AS records, regexp_extract_all(lower(maker), '[\p{L}\p{Nd}]+') AS words
    FROM clean_catalog WHERE maker IS NOT NULL GROUP BY maker
),
companies AS (
    SELECT *, CASE WHEN len(words) = 0 THEN ['', maker]
                   WHEN len(words) > 1 AND words[-1] IN ('inc', 'ltd', 'corp', 'co', 'gmbh')
                       THEN words[:-2]
                   ELSE words END AS company
    FROM spellings
)
SELECT maker AS manufacturer,
       first(maker) OVER (PARTITION BY company ORDER BY records DESC, maker) AS usual_name, records
FROM companies
