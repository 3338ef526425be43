-- The columns of the six source tables.
SELECT table_name, column_name, ordinal_position::INT AS ordinal, data_type
FROM information_schema.columns
WHERE table_name IN ('log_logradouro', 'log_bairro', 'log_localidade', 'log_cpc',
                     'log_grande_usuario', 'log_unid_oper')
