SELECT DISTINCT * EXCLUDE (source) FROM ({{street_rows}})
