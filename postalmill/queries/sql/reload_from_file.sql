SELECT * EXCLUDE (line_id, file_name) FROM ({{stream_load_lines}})
