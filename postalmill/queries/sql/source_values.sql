-- Every value of the six source tables as text, with its length if the column is text.
WITH cells AS (
    SELECT 'log_logradouro' AS table_name, *
    FROM (SELECT log_nu AS record_nu, COLUMNS(*)::VARCHAR FROM log_logradouro)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record_nu))))
    UNION ALL SELECT 'log_bairro', *
    FROM (SELECT bai_nu AS record_nu, COLUMNS(*)::VARCHAR FROM log_bairro)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record_nu))))
    UNION ALL SELECT 'log_localidade', *
    FROM (SELECT loc_nu AS record_nu, COLUMNS(*)::VARCHAR FROM log_localidade)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record_nu))))
    UNION ALL SELECT 'log_cpc', *
    FROM (SELECT cpc_nu AS record_nu, COLUMNS(*)::VARCHAR FROM log_cpc)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record_nu))))
    UNION ALL SELECT 'log_grande_usuario', *
    FROM (SELECT gru_nu AS record_nu, COLUMNS(*)::VARCHAR FROM log_grande_usuario)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record_nu))))
    UNION ALL SELECT 'log_unid_oper', *
    FROM (SELECT uop_nu AS record_nu, COLUMNS(*)::VARCHAR FROM log_unid_oper)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record_nu))))
)
SELECT cells.*, CASE WHEN data_type = 'VARCHAR' THEN length(text)::INT END AS n_chars
FROM cells JOIN ({{source_columns}}) USING (table_name, column_name)
