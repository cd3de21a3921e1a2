SELECT a.search_id AS first_id, b.search_id AS second_id, key1 AS part1, key2 AS part2
FROM searches a
JOIN searches b USING (visitor)
JOIN known ON key1 = a.part_key AND key2 = b.part_key
WHERE NOT a.is_late AND NOT b.is_late
  AND b.search_ts > a.search_ts AND b.search_ts <= a.search_ts + INTERVAL 30 MINUTE
