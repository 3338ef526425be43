SELECT cep, pais, uf, cod_cidade, cidade, bairro, replace(c.rua, ';', ',') AS rua, source,
       count(*) OVER (PARTITION BY cep) AS n_candidates
FROM (SELECT DISTINCT * FROM ({{candidate_rows}}) WHERE cep IS NOT NULL) c
QUALIFY row_number() OVER (
    PARTITION BY cep
    ORDER BY list_position(['log_logradouro', 'log_localidade', 'log_cpc', 'log_grande_usuario',
                            'log_unid_oper'], source),
             bairro NULLS LAST, c.rua NULLS LAST, cidade NULLS LAST, cod_cidade NULLS LAST,
             uf NULLS LAST
) = 1
