WITH grouped AS (SELECT part1, part2 FROM group_pairs WHERE part1 <> '' AND part2 <> '')
SELECT *, 'groups' AS found_in FROM (SELECT * FROM grouped EXCEPT SELECT * FROM known)
UNION ALL
SELECT *, 'pairs' FROM (SELECT * FROM known EXCEPT SELECT * FROM grouped)
