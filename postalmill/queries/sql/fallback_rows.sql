-- Every fallback row whose code no street has, once per combination of matching lookup rows.
SELECT p.source, p.cep, 'BRA' AS pais, p.ufe_sg AS uf, p.loc_nu AS cod_cidade,
       CASE WHEN p.source = 'log_localidade' THEN p.own_name ELSE l.loc_no END AS cidade,
       d.bai_no AS bairro, p.address AS rua
FROM ({{fallback_places}}) p
LEFT JOIN log_localidade l ON l.loc_nu = CASE WHEN p.source <> 'log_localidade' THEN p.loc_nu END
LEFT JOIN log_bairro d ON d.bai_nu = p.bai_nu
WHERE p.cep IS NOT NULL AND NOT EXISTS (SELECT 1 FROM log_logradouro s WHERE s.cep = p.cep)
