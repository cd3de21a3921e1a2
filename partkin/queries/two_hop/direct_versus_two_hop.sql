WITH inside AS (
    SELECT key1 FROM keyed_links WHERE starts_inside
    UNION
    SELECT key2 FROM keyed_links WHERE ends_inside
),
claims AS (
    SELECT key1, key2, 'direct' AS kind FROM keyed_links WHERE starts_inside AND ends_inside
    UNION ALL
    SELECT a.member, b.member, 'two_hop'
    FROM keyed_bridge_members a JOIN keyed_bridge_members b USING (bridge)
    UNION ALL
    SELECT key1, key2, 'known' FROM known
    WHERE key1 IN (SELECT * FROM inside) AND key2 IN (SELECT * FROM inside)
),
flags AS (
    SELECT bool_or(kind = 'direct') AS is_direct, bool_or(kind = 'two_hop') AS is_two_hop,
           bool_or(kind = 'known') AS is_known
    FROM claims WHERE key1 <> key2 GROUP BY key1, key2
)
SELECT is_direct, is_two_hop, is_known, count(*) AS pairs FROM flags GROUP BY ALL
