SELECT DISTINCT a.member AS part1, b.member AS part2, coalesce(mark, 'N') AS isfff,
       coalesce(x.manufacturer, '#####') AS manu1, coalesce(y.manufacturer, '#####') AS manu2
FROM keyed_bridge_members a
JOIN keyed_bridge_members b ON a.bridge = b.bridge AND a.member <> b.member
LEFT JOIN key_marks ON key1 = a.member AND key2 = b.member
LEFT JOIN keyed_catalog x ON x.part_key = a.member
LEFT JOIN keyed_catalog y ON y.part_key = b.member
WHERE a.weight <= 10000 AND b.weight <= 10000
