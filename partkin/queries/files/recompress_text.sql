SELECT raw_line FROM related_lines WHERE NOT regexp_matches(raw_line, '[\r\n]')
