SELECT d.cep, count(*) AS n_rows,
       (SELECT count(*) FROM ({{coded_addresses}}) WHERE codigo = d.cep) AS n_addresses
FROM (SELECT replace(cep, '"', '') AS cep FROM ({{build_dimension}})) d
ANTI JOIN ({{refresh_dimension}}) stored ON stored.codigo = d.cep
WHERE d.cep <> ''
GROUP BY d.cep
