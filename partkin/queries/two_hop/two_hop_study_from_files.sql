WITH members AS (
    SELECT part2 AS bridge, part1 AS member, key1 AS member_key, max(weight) AS weight
    FROM delivered_links WHERE starts_inside AND NOT ends_inside GROUP BY ALL
)
SELECT a.member_key AS part1, b.member_key AS part2, concat(a.weight, ':', b.weight) AS weight,
       coalesce(mark, 'N') AS isfff
FROM members a
JOIN members b ON a.bridge = b.bridge AND a.member <> b.member
LEFT JOIN key_marks ON key1 = a.member_key AND key2 = b.member_key
