SELECT file_name, n_fields, count(*) AS n_lines, min(line_id) AS first_line_id, n_fields = 8 AS is_ok
FROM (SELECT *, len(string_split(line_text, ';'))::INT AS n_fields FROM postal_file_lines)
GROUP BY file_name, n_fields
