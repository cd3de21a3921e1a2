SELECT search_id, search_ts, part_key, category, ct_remote_address, ct_user_agent, is_late
FROM keyed_searches
