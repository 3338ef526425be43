WITH fates AS (
    SELECT 'log_logradouro' AS source, 'kept' AS fate FROM log_logradouro
    UNION ALL
    SELECT source, CASE WHEN cep IS NULL THEN 'no_code'
                        WHEN cep IN (SELECT cep FROM log_logradouro) THEN 'covered' ELSE 'kept' END
    FROM ({{fallback_places}})
    UNION ALL SELECT source, 'joined' FROM ({{candidate_rows}})
    UNION ALL SELECT source, 'distinct' FROM (SELECT DISTINCT * FROM ({{candidate_rows}}))
    UNION ALL SELECT unnest(['log_logradouro', 'log_localidade', 'log_cpc', 'log_grande_usuario',
                             'log_unid_oper']), 'listed'
)
SELECT source, count(*) FILTER (fate IN ('no_code', 'covered', 'kept')) AS n_read,
       count(*) FILTER (fate = 'no_code') AS n_no_code,
       count(*) FILTER (fate = 'covered') AS n_covered, count(*) FILTER (fate = 'kept') AS n_kept,
       count(*) FILTER (fate = 'joined') AS n_joined, count(*) FILTER (fate = 'distinct') AS n_distinct
FROM fates GROUP BY source
