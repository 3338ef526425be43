SELECT * EXCLUDE (line_text, reason) FROM ({{parsed_lines}}) WHERE reason IS NULL
