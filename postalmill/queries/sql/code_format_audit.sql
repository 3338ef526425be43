WITH codes AS (
    SELECT 'log_logradouro' AS table_name, cep FROM log_logradouro
    UNION ALL SELECT source, cep FROM ({{fallback_places}})
), classed AS (
    SELECT *, regexp_replace(cep, '[^0-9]', '', 'g') AS digits,
           CASE WHEN cep IS NULL OR cep = '' THEN 'missing'
                WHEN length(digits) <> 8 THEN 'invalid'
                WHEN digits = cep THEN 'valid' ELSE 'decorated' END AS code_class
    FROM codes
), street_codes AS (SELECT cep FROM log_logradouro WHERE cep IS NOT NULL)
SELECT table_name, code_class, count(*) AS n_rows, count(DISTINCT cep) AS n_codes,
       count(*) FILTER (code_class = 'decorated' AND cep NOT IN (FROM street_codes)
                        AND digits IN (FROM street_codes)) AS n_hidden
FROM classed GROUP BY table_name, code_class
