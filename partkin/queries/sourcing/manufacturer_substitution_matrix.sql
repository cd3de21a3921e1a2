WITH direct AS (
    SELECT key1, key2, max(weight) AS top_weight FROM keyed_links
    WHERE starts_inside AND ends_inside AND key1 <> key2 AND weight <= 10000 GROUP BY ALL
)
SELECT a.maker AS manu1, b.maker AS manu2, count(*) AS pairs, count(mark) AS known_pairs,
       sum(top_weight)::BIGINT AS total_weight
FROM direct
LEFT JOIN key_marks USING (key1, key2)
JOIN key_makers a ON a.part_key = key1
JOIN key_makers b ON b.part_key = key2
GROUP BY a.maker, b.maker
