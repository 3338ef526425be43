-- Every street with its names, once per combination of matching lookup rows.
SELECT 'log_logradouro' AS source, s.cep, 'BRA' AS pais, s.ufe_sg AS uf, l.loc_nu AS cod_cidade,
       l.loc_no AS cidade, d.bai_no AS bairro,
       coalesce(s.tlo_tx, '') || ' ' || coalesce(s.log_no, '') AS rua
FROM log_logradouro s
LEFT JOIN log_bairro d ON d.bai_nu = s.bai_nu_ini AND d.ufe_sg = s.ufe_sg
LEFT JOIN log_localidade l ON l.loc_nu = s.loc_nu AND l.ufe_sg = s.ufe_sg
