SELECT nullif(replace(cep, '"', ''), '') AS codigo, pais, nullif(replace(uf, '"', ''), '') AS uf,
       cod_cidade, nullif(replace(cidade, '"', ''), '') AS cidade,
       nullif(replace(bairro, '"', ''), '') AS bairro, nullif(replace(rua, '"', ''), '') AS rua,
       token AS rua_hash
FROM ({{dimension_with_tokens}}) d
WHERE NOT regexp_matches(concat(d.cep, d.uf, d.cidade, d.bairro, d.rua), '[;\r\n]')
