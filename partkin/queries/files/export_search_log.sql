SELECT search_id, search_ts, logged_ts, part_number, category, ct_remote_address, ct_user_agent
FROM log_rows
WHERE NOT regexp_matches(part_number || category || ct_remote_address || ct_user_agent, '[\t\r\n]')
