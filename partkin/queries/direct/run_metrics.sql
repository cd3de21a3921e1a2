SELECT 'valid_categories' AS metric, count(*) AS value FROM direct_pairs
UNION ALL SELECT 'direct_matches', count(*) FROM direct_pairs WHERE isfff = 'Y'
UNION ALL SELECT 'groups_processed', count(*) FROM group_lines WHERE status = 'ok'
UNION ALL SELECT 'over_weight_1', count(*) FROM direct_pairs WHERE weight > 10000
UNION ALL SELECT 'over_weight_2', 0
UNION ALL SELECT 'two_hop_matches', count(*) FROM two_hop JOIN key_marks USING (key1, key2)
