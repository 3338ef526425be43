WITH spellings AS (SELECT cep, ufe_sg, tlo_tx, log_no, count(*) AS n FROM log_logradouro GROUP BY ALL)
SELECT cep, ufe_sg, tlo_tx, log_no, (sum(n) OVER alike)::BIGINT AS n_rows,
       count(*) OVER alike AS n_spellings
FROM spellings
WINDOW alike AS (PARTITION BY lower(rtrim(cep, ' ')), lower(rtrim(ufe_sg, ' ')),
                              lower(rtrim(tlo_tx, ' ')), lower(rtrim(log_no, ' ')))
QUALIFY row_number() OVER (alike ORDER BY cep, ufe_sg, tlo_tx, log_no) = 1
