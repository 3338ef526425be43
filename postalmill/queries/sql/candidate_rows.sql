-- The dimension's rows with their source, before repeats and separators are removed.
SELECT * FROM ({{street_rows}}) UNION ALL SELECT * FROM ({{fallback_rows}})
