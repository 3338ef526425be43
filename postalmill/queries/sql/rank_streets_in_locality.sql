SELECT log_nu, ufe_sg, loc_nu, log_no,
       rank() OVER (PARTITION BY ufe_sg, loc_nu ORDER BY log_no NULLS FIRST) AS name_rank
FROM log_logradouro
