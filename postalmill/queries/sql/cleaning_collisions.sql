WITH texts AS (
    SELECT concat(tlo_tx, ' ', log_no) AS raw FROM log_logradouro
    UNION ALL SELECT address FROM ({{fallback_places}}) WHERE address IS NOT NULL
)
SELECT replace(replace(raw, ';', ','), '"', '') AS stored_text, count(DISTINCT raw) AS n_raw,
       count(DISTINCT replace(raw, ';', ',')) AS n_token_inputs, count(*) AS n_rows
FROM texts GROUP BY stored_text HAVING n_raw > 1
