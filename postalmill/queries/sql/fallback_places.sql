-- The rows of the four fallback sources in one shape.
SELECT 'log_localidade' AS source, loc_nu AS record_nu, cep, ufe_sg, loc_nu,
       NULL::BIGINT AS bai_nu, loc_no AS own_name, NULL::VARCHAR AS address
FROM log_localidade
UNION ALL
SELECT 'log_cpc', cpc_nu, cep, ufe_sg, loc_nu, NULL, NULL, cpc_endereco FROM log_cpc
UNION ALL
SELECT 'log_grande_usuario', gru_nu, cep, ufe_sg, loc_nu, bai_nu, NULL, gru_endereco
FROM log_grande_usuario
UNION ALL
SELECT 'log_unid_oper', uop_nu, cep, ufe_sg, loc_nu, bai_nu, NULL, uop_endereco FROM log_unid_oper
