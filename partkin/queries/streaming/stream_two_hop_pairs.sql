WITH members AS (
    SELECT part2 AS bridge, part1 AS member, min(delivery_date) AS since
    FROM delivered_links WHERE starts_inside AND NOT ends_inside GROUP BY ALL
)
SELECT bridge, a.member AS part1, b.member AS part2, greatest(a.since, b.since) AS found_on
FROM members a JOIN members b USING (bridge) WHERE a.member <> b.member
