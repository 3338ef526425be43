-- The localities and districts in one shape.
SELECT 'log_localidade' AS target, loc_nu AS number, ufe_sg, loc_no AS name FROM log_localidade
UNION ALL SELECT 'log_bairro', bai_nu, ufe_sg, bai_no FROM log_bairro
