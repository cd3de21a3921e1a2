SELECT a.category, a.bridge, count(DISTINCT a.member) AS members, count(*) AS pairs,
       count(mark) AS known_pairs, known_pairs / pairs AS known_rate
FROM all_bridge_members a
JOIN all_bridge_members b
    ON a.category = b.category AND a.bridge = b.bridge AND a.member <> b.member
LEFT JOIN key_marks ON key1 = a.member AND key2 = b.member
GROUP BY a.category, a.bridge
