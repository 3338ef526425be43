SELECT DISTINCT * FROM ({{fallback_rows}})
