SELECT f[1] AS codigo, f[2] AS pais, f[3] AS uf, f[4]::BIGINT AS cod_cidade, f[5] AS cidade,
       f[6] AS bairro, f[7] AS rua, f[8] AS rua_hash
FROM (SELECT [nullif(field, '') FOR field IN string_split(line, ';')] AS f
      FROM ({{export_dimension_file}}) WHERE NOT is_bad)
