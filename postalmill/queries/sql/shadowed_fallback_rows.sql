SELECT source, record_nu, cep,
       (SELECT count(*) FROM log_logradouro s WHERE s.cep = p.cep) AS n_streets,
       EXISTS (SELECT 1 FROM log_logradouro s
               WHERE s.cep = p.cep AND s.loc_nu = p.loc_nu AND s.ufe_sg = p.ufe_sg) AS same_place
FROM ({{fallback_places}}) p
WHERE cep IN (SELECT cep FROM log_logradouro)
