WITH states AS ({{stream_upsert_streets}})
SELECT * FROM log_logradouro ANTI JOIN states USING (log_nu)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, is_deleted) FROM states WHERE NOT is_deleted
