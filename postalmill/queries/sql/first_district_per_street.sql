SELECT * FROM (
    SELECT DISTINCT log_nu, cep, s.ufe_sg, s.loc_nu, concat(tlo_tx, ' ', log_no) AS rua,
           bai_no AS bairro
    FROM log_logradouro s LEFT JOIN log_bairro d ON d.bai_nu = s.bai_nu_ini AND d.ufe_sg = s.ufe_sg
)
QUALIFY rank() OVER (PARTITION BY cep, ufe_sg, loc_nu, rua ORDER BY bairro NULLS FIRST) = 1
