SELECT cep, pais, uf, cod_cidade, cidade, bairro, replace(c.rua, ';', ',') AS rua,
       bool_or(source = 'log_logradouro') AS from_street,
       bool_or(source = 'log_localidade') AS from_locality,
       bool_or(source = 'log_cpc') AS from_box,
       bool_or(source = 'log_grande_usuario') AS from_large_user,
       bool_or(source = 'log_unid_oper') AS from_unit,
       count(DISTINCT [c.rua]) AS n_copies
FROM ({{candidate_rows}}) c
GROUP BY ALL
