WITH offences AS (
    SELECT unnest(['cep', 'uf', 'cidade', 'bairro', 'rua']) AS column_name, unnest(texts) AS bad_value,
           len([t FOR t IN texts IF regexp_matches(t, '[;\r\n]')]) AS n_offences
    FROM (SELECT [cep, uf, cidade, bairro, rua] AS texts FROM ({{build_dimension}}))
)
SELECT column_name, bad_value, count(*) AS n_rows, count(*) FILTER (n_offences = 1) AS n_freed
FROM offences WHERE regexp_matches(bad_value, '[;\r\n]')
GROUP BY column_name, bad_value
