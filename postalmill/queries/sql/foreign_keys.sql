-- Every value that should be the number of a locality or a district.
SELECT 'log_logradouro' AS table_name, log_nu AS record_nu, ufe_sg, 'loc_nu' AS column_name,
       loc_nu AS number, 'log_localidade' AS target
FROM log_logradouro
UNION ALL SELECT 'log_bairro', bai_nu, ufe_sg, 'loc_nu', loc_nu, 'log_localidade' FROM log_bairro
UNION ALL SELECT 'log_cpc', cpc_nu, ufe_sg, 'loc_nu', loc_nu, 'log_localidade' FROM log_cpc
UNION ALL SELECT 'log_grande_usuario', gru_nu, ufe_sg, 'loc_nu', loc_nu, 'log_localidade'
FROM log_grande_usuario
UNION ALL SELECT 'log_unid_oper', uop_nu, ufe_sg, 'loc_nu', loc_nu, 'log_localidade'
FROM log_unid_oper
UNION ALL SELECT 'log_logradouro', log_nu, ufe_sg, 'bai_nu_ini', bai_nu_ini, 'log_bairro'
FROM log_logradouro
UNION ALL SELECT 'log_grande_usuario', gru_nu, ufe_sg, 'bai_nu', bai_nu, 'log_bairro'
FROM log_grande_usuario
UNION ALL SELECT 'log_unid_oper', uop_nu, ufe_sg, 'bai_nu', bai_nu, 'log_bairro' FROM log_unid_oper
