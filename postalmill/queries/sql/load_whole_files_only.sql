SELECT file_name, count(*) AS n_lines, count(reason) AS n_bad,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
       if(count(reason) = 0, count(*), 0) AS n_loaded
FROM ({{parsed_lines}})
GROUP BY file_name
