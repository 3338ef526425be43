WITH lines AS (
    SELECT replace(concat(cep, ';', pais, ';', uf, ';', cod_cidade, ';', cidade, ';', bairro, ';',
                          rua, ';', token), '"', '') AS line
    FROM ({{dimension_with_tokens}})
)
SELECT line, len(string_split(line, ';'))::INT AS n_fields,
       n_fields <> 8 OR regexp_matches(line, '[\r\n]') AS is_bad
FROM lines
