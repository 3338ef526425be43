WITH merged AS (
    SELECT s.cep, s.ufe_sg AS uf, l.loc_nu AS cod_cidade, l.loc_no AS cidade, d.bai_no AS bairro,
           coalesce(s.tlo_tx, '') || ' ' || coalesce(s.log_no, '') AS street
    FROM log_logradouro s
    LEFT JOIN log_bairro d
        ON d.bai_nu = s.bai_nu_ini AND lower(rtrim(d.ufe_sg, ' ')) = lower(rtrim(s.ufe_sg, ' '))
    LEFT JOIN log_localidade l
        ON l.loc_nu = s.loc_nu AND lower(rtrim(l.ufe_sg, ' ')) = lower(rtrim(s.ufe_sg, ' '))
    UNION ALL
    SELECT p.cep, p.ufe_sg, p.loc_nu, coalesce(p.own_name, l.loc_no), d.bai_no, p.address
    FROM ({{fallback_places}}) p
    LEFT JOIN log_localidade l ON l.loc_nu = CASE WHEN source <> 'log_localidade' THEN p.loc_nu END
    LEFT JOIN log_bairro d ON d.bai_nu = p.bai_nu
    WHERE p.cep IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM log_logradouro s WHERE lower(rtrim(s.cep, ' ')) = lower(rtrim(p.cep, ' '))
    )
)
SELECT cep, 'BRA' AS pais, uf, cod_cidade, cidade, bairro, replace(street, ';', ',') AS rua
FROM merged
QUALIFY row_number() OVER (
    PARTITION BY lower(rtrim(cep, ' ')), lower(rtrim(uf, ' ')), cod_cidade,
                 lower(rtrim(cidade, ' ')), lower(rtrim(bairro, ' ')), lower(rtrim(street, ' '))
    ORDER BY cep, uf, cidade, bairro, street
) = 1
