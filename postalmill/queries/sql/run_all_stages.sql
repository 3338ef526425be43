WITH imported AS ({{import_source_tables}}),
streets AS (FROM log_logradouro WHERE coalesce(length(COLUMNS(*)::VARCHAR), 0) <= 255),
districts AS (FROM log_bairro WHERE coalesce(length(COLUMNS(*)::VARCHAR), 0) <= 255),
localities AS (FROM log_localidade WHERE coalesce(length(COLUMNS(*)::VARCHAR), 0) <= 255),
boxes AS (FROM log_cpc WHERE coalesce(length(COLUMNS(*)::VARCHAR), 0) <= 255),
large_users AS (FROM log_grande_usuario WHERE coalesce(length(COLUMNS(*)::VARCHAR), 0) <= 255),
units AS (FROM log_unid_oper WHERE coalesce(length(COLUMNS(*)::VARCHAR), 0) <= 255),
exported AS (
    WITH log_logradouro AS (FROM streets), log_bairro AS (FROM districts),
         log_localidade AS (FROM localities), log_cpc AS (FROM boxes),
         log_grande_usuario AS (FROM large_users), log_unid_oper AS (FROM units)
    SELECT count(*) FILTER (NOT is_bad) AS n_good, count(*) FILTER (is_bad) AS n_bad
    FROM ({{export_dimension_file}})
)
SELECT 'backup' AS stage, count(*) AS n_rows, 0::BIGINT AS n_rejected FROM dim_postal
UNION ALL SELECT 'import', sum(n_loaded)::BIGINT, sum(n_rejected)::BIGINT FROM imported
UNION ALL SELECT 'build', n_good + n_bad, 0 FROM exported
UNION ALL SELECT 'export', n_good, n_bad FROM exported
UNION ALL SELECT 'reload', n_good, 0 FROM exported
