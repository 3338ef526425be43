SELECT log_nu, ufe_sg, loc_nu, bai_nu_ini, cep, tlo_tx, log_no, log_complemento, log_no_abrev,
       change_id, changed_at, operacao = 'DEL' AS is_deleted
FROM street_changes WHERE log_nu IS NOT NULL AND operacao IN ('INS', 'UPD', 'DEL')
QUALIFY row_number() OVER (PARTITION BY log_nu ORDER BY changed_at DESC, change_id DESC) = 1
