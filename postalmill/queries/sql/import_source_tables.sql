WITH source_rows AS (
    SELECT 'log_logradouro' AS table_name, list_value(*COLUMNS(*)) AS lengths
    FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM log_logradouro)
    UNION ALL SELECT 'log_bairro', list_value(*COLUMNS(*))
    FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM log_bairro)
    UNION ALL SELECT 'log_localidade', list_value(*COLUMNS(*))
    FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM log_localidade)
    UNION ALL SELECT 'log_cpc', list_value(*COLUMNS(*))
    FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM log_cpc)
    UNION ALL SELECT 'log_grande_usuario', list_value(*COLUMNS(*))
    FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM log_grande_usuario)
    UNION ALL SELECT 'log_unid_oper', list_value(*COLUMNS(*))
    FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM log_unid_oper)
), listed AS (SELECT table_name, max(ordinal) AS n_columns FROM ({{source_columns}}) GROUP BY ALL),
counted AS (
    SELECT table_name, n_columns, count(lengths) AS n_read,
           count(*) FILTER (list_max(lengths) > 255) AS n_rejected
    FROM listed LEFT JOIN source_rows USING (table_name) GROUP BY ALL
)
SELECT table_name, n_columns, n_read, n_read - n_rejected AS n_loaded, n_rejected FROM counted
