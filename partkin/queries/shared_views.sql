-- Views that the queries' SQL files share. DuckDB evaluates only those that a statement uses.
WITH
links AS (
    SELECT coalesce(part1, '') AS part1, coalesce(part2, '') AS part2, weight,
           coalesce(category1, '') AS category1, coalesce(category2, '') AS category2,
           upper(regexp_replace(coalesce(part1, ''), '[^a-zA-Z0-9]', '', 'g')) AS key1,
           upper(regexp_replace(coalesce(part2, ''), '[^a-zA-Z0-9]', '', 'g')) AS key2,
           coalesce(category1, '') = 'Microcontrollers and Processors' AS starts_inside,
           coalesce(category2, '') = 'Microcontrollers and Processors' AS ends_inside
    FROM related_parts
),
keyed_links AS (SELECT * FROM links WHERE key1 <> '' AND key2 <> ''),
neighbours AS (
    SELECT key1, key2 FROM keyed_links WHERE key1 <> key2
    UNION
    SELECT key2, key1 FROM keyed_links WHERE key1 <> key2
),
bridge_members AS (
    SELECT part2 AS bridge, part1 AS member, key1 AS member_key, max(weight) AS weight,
           count(*) AS edge_rows
    FROM links WHERE starts_inside AND NOT ends_inside GROUP BY ALL
),
keyed_bridge_members AS (
    SELECT key2 AS bridge, key1 AS member, max(weight) AS weight
    FROM keyed_links WHERE starts_inside AND NOT ends_inside GROUP BY ALL
),
all_bridge_members AS (
    SELECT DISTINCT category1 AS category, key2 AS bridge, key1 AS member
    FROM keyed_links WHERE category1 <> '' AND category1 <> category2
),

listed AS (
    SELECT coalesce(part1, '') AS part1, coalesce(part2, '') AS part2,
           upper(regexp_replace(coalesce(part1, ''), '[^a-zA-Z0-9]', '', 'g')) AS key1,
           upper(regexp_replace(coalesce(part2, ''), '[^a-zA-Z0-9]', '', 'g')) AS key2
    FROM equivalence_pairs
),
stored_marks AS (SELECT DISTINCT part1 AS key1, part2 AS key2, 'Y' AS mark FROM listed),
key_marks AS (SELECT DISTINCT key1, key2, 'Y' AS mark FROM listed),
known AS (SELECT key1, key2 FROM key_marks WHERE key1 <> '' AND key2 <> '' AND key1 <> key2),
equivalents AS (SELECT key1, key2 FROM known UNION SELECT key2, key1 FROM known),

direct_pairs AS (
    SELECT key1 AS part1, key2 AS part2, weight, category1, category2, coalesce(mark, 'N') AS isfff
    FROM links LEFT JOIN stored_marks USING (key1, key2)
    WHERE starts_inside AND ends_inside
),
two_hop AS (
    SELECT a.member AS part1, b.member AS part2, a.member_key AS key1, b.member_key AS key2,
           concat(a.weight, ':', b.weight) AS weight
    FROM bridge_members a JOIN bridge_members b ON a.bridge = b.bridge AND a.member <> b.member
),

group_lines AS (
    SELECT line_id, pieces[1] AS group_id, string_split(listing, chr(7)) AS tokens,
           CASE WHEN listing = '' THEN 'no_members'
                WHEN len(tokens) % 2 = 1 THEN 'odd_tokens'
                ELSE 'ok' END AS status
    FROM (
        SELECT line_id, regexp_split_to_array(raw_line, '[\x09-\x0D ]+') AS pieces,
               rtrim(coalesce(pieces[2], ''), chr(7)) AS listing
        FROM equivalence_groups
    )
),
group_members AS (
    SELECT DISTINCT line_id, group_id,
           upper(regexp_replace(token, '[^a-zA-Z0-9]', '', 'g')) AS member
    FROM (
        SELECT line_id, group_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM group_lines WHERE status = 'ok'
    )
    WHERE place % 2 = 0
),
group_pairs AS (
    SELECT a.member AS part1, b.member AS part2, a.group_id
    FROM group_members a JOIN group_members b ON a.line_id = b.line_id AND a.member <> b.member
),
group_marks AS (SELECT DISTINCT part1, part2, 'Y' AS mark FROM group_pairs),

link_lines AS (
    SELECT line_id, delivery_date, string_split(raw_line, chr(9)) AS fields,
           CASE WHEN len(fields) < 5 THEN 'short_row'
                WHEN regexp_full_match(fields[3], '[+-]?[0-9]+')
                     AND try_cast(fields[3] AS INTEGER) IS NOT NULL THEN 'ok'
                ELSE 'bad_weight' END AS status
    FROM related_lines
),
delivered_links AS (
    SELECT line_id, delivery_date, fields[1] AS part1, fields[2] AS part2,
           try_cast(fields[3] AS INTEGER) AS weight, fields[4] AS category1, fields[5] AS category2,
           upper(regexp_replace(fields[1], '[^a-zA-Z0-9]', '', 'g')) AS key1,
           upper(regexp_replace(fields[2], '[^a-zA-Z0-9]', '', 'g')) AS key2,
           fields[4] = 'Microcontrollers and Processors' AS starts_inside,
           fields[5] = 'Microcontrollers and Processors' AS ends_inside
    FROM link_lines WHERE status = 'ok'
),
current_links AS (
    SELECT * FROM (SELECT * FROM delivered_links UNION ALL BY NAME SELECT * FROM links)
    QUALIFY row_number() OVER (
        PARTITION BY part1, part2
        ORDER BY delivery_date DESC NULLS LAST, line_id DESC, weight DESC NULLS LAST,
                 category1 DESC, category2 DESC
    ) = 1
),

export_header AS (
    SELECT raw_line AS header, list_reverse(string_split(raw_line, chr(9))) AS reversed,
           len(reversed) + 1 AS beyond
    FROM catalog_lines ORDER BY file_name, line_no LIMIT 1
),
export_records AS (
    SELECT fields[beyond - list_position(reversed, 'MfrPartNumber')] AS mfrpartnumber,
           fields[beyond - list_position(reversed, 'IhsClass')] AS ihsclass,
           fields[beyond - list_position(reversed, 'IhsCategory')] AS ihscategory,
           fields[beyond - list_position(reversed, 'SubCategory')] AS subcategory,
           fields[beyond - list_position(reversed, 'Manufacturer')] AS manufacturer
    FROM (SELECT raw_line, string_split(raw_line, chr(9)) AS fields FROM catalog_lines)
    JOIN export_header ON raw_line <> header
),
both_catalogs AS (
    SELECT is_next, lower(trim(replace(lifecycle, '"', ''), ' ')) AS lifecycle,
           regexp_replace(
               upper(replace(regexp_replace(
                   regexp_replace(coalesce(mfrpartnumber, ''), '[\x09-\x0D -]', '', 'g'),
                   '<[^>]+>', '', 'g'), '"', '')),
               '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS part_number,
           upper(regexp_replace(regexp_replace(coalesce(mfrpartnumber, ''), '<[^>]+>', '', 'g'),
                                '[^a-zA-Z0-9]', '', 'g')) AS part_key,
           nullif(replace(ihsclass, '"', ''), '') AS level1,
           nullif(replace(ihscategory, '"', ''), '') AS level2,
           nullif(replace(subcategory, '"', ''), '') AS level3,
           nullif(replace(manufacturer, '"', ''), '') AS maker,
           coalesce(level1, '#####') AS ihs_class, coalesce(level2, '#####') AS ihs_category,
           coalesce(level3, '#####') AS sub_category, coalesce(maker, '#####') AS manufacturer
    FROM (
        SELECT *, true AS is_next FROM export_records WHERE COLUMNS(*) IS NOT NULL
        UNION ALL BY NAME
        SELECT *, false AS is_next FROM catalog_raw
    )
),
clean_catalog AS (SELECT * FROM both_catalogs WHERE NOT is_next),
next_catalog AS (SELECT * FROM both_catalogs WHERE is_next),
keyed_catalog AS (SELECT * FROM clean_catalog WHERE part_key <> ''),
number_makers AS (SELECT DISTINCT part_number, manufacturer FROM clean_catalog),
next_number_makers AS (SELECT DISTINCT part_number, manufacturer FROM next_catalog),
key_makers AS (SELECT DISTINCT part_key, maker FROM keyed_catalog WHERE maker IS NOT NULL),

log_rows AS (
    SELECT search_id, make_timestamp(epoch_us(search_ts)) AS search_ts,
           make_timestamp(epoch_us(logged_ts)) AS logged_ts,
           coalesce(part_number, '') AS part_number, coalesce(category, '') AS category,
           coalesce(ct_remote_address, '') AS ct_remote_address,
           coalesce(ct_user_agent, '') AS ct_user_agent,
           dense_rank() OVER (
               ORDER BY coalesce(ct_remote_address, ''), coalesce(ct_user_agent, '')
           ) AS visitor,
           upper(regexp_replace(coalesce(part_number, ''), '[^a-zA-Z0-9]', '', 'g')) AS part_key,
           epoch_us(logged_ts) - epoch_us(search_ts) > 3600000000 AS is_late
    FROM search_log
),
searches AS (SELECT DISTINCT * FROM log_rows),
keyed_searches AS (SELECT * FROM searches WHERE part_key <> ''),
visits AS (SELECT DISTINCT part_key, visitor FROM keyed_searches),
audiences AS (SELECT part_key, count(*) AS users FROM visits GROUP BY part_key)
