SELECT part_number, manufacturer, count(*) AS records FROM clean_catalog GROUP BY ALL
