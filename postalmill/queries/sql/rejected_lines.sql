SELECT line_id, file_name, line_text, reason FROM ({{parsed_lines}}) WHERE reason IS NOT NULL
