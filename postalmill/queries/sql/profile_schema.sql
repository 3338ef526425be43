SELECT table_name, column_name, ordinal,
       CASE data_type WHEN 'INTEGER' THEN 'INT' WHEN 'DOUBLE' THEN 'FLOAT' WHEN 'BOOLEAN' THEN 'BIT'
                      WHEN 'TIMESTAMP' THEN 'DATETIME' ELSE 'NVARCHAR(255)' END AS target_type,
       count(v.column_name) AS n_rows, count(v.column_name) - count(text) AS n_null,
       max(n_chars) AS max_len, count(*) FILTER (n_chars > 255) AS n_too_long
FROM ({{source_columns}}) LEFT JOIN ({{source_values}}) v USING (table_name, column_name)
GROUP BY ALL
