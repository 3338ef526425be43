SELECT table_name, record_nu, column_name, n_chars FROM ({{source_values}}) WHERE n_chars > 255
