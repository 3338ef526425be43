-- Every line with its fields and the reason to refuse it, read one character at a time.
WITH RECURSIVE scan(line_id, rest, quoted, field, fields) AS (
    SELECT line_id, line_text || ';', false, NULL::VARCHAR, []::VARCHAR[] FROM postal_file_lines
    UNION ALL
    SELECT line_id, substr(rest, if(escaped, 3, 2)), quoted <> (symbol = '"' AND NOT escaped),
           CASE WHEN splits THEN NULL WHEN symbol = '"' AND NOT escaped THEN coalesce(field, '')
                ELSE concat(field, symbol) END,
           if(splits, list_append(fields, field), fields)
    FROM (SELECT *, left(rest, 1) AS symbol, quoted AND left(rest, 2) = '""' AS escaped,
                 NOT quoted AND left(rest, 1) = ';' AS splits
          FROM scan WHERE rest <> '')
)
SELECT line_id, file_name, line_text, fields[1] AS codigo, fields[2] AS pais, fields[3] AS uf,
       CASE WHEN regexp_full_match(fields[4], ' *[+-]?[0-9]+ *')
            THEN try_cast(fields[4] AS BIGINT) END AS cod_cidade,
       fields[5] AS cidade, fields[6] AS bairro, fields[7] AS rua, fields[8] AS rua_hash,
       CASE WHEN quoted THEN 'open_quote' WHEN len(fields) < 8 THEN 'too_few_fields'
            WHEN len(fields) > 8 THEN 'too_many_fields'
            WHEN fields[4] IS NOT NULL AND cod_cidade IS NULL THEN 'bad_number' END AS reason
FROM scan JOIN postal_file_lines USING (line_id)
WHERE rest = ''
