SELECT cep AS codigo, * EXCLUDE (cep) FROM ({{build_dimension}})
WHERE coalesce(length(COLUMNS(*)::VARCHAR), 0) <= 255
