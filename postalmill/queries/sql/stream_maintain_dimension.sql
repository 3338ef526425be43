WITH changed_streets AS ({{apply_street_changes}})
SELECT * FROM (WITH log_logradouro AS (FROM changed_streets) {{build_dimension}})
