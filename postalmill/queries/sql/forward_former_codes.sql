WITH RECURSIVE live AS (SELECT cep FROM ({{apply_street_changes}}) WHERE cep IS NOT NULL),
retired AS (FROM ({{code_successors}}) WHERE old_code NOT IN (FROM live)),
walks(codigo, final_code, n_steps) AS (
    SELECT old_code, next_code, 1 FROM retired
    UNION ALL
    SELECT w.codigo, r.next_code, w.n_steps + 1
    FROM walks w JOIN retired r ON r.old_code = w.final_code
)
SELECT addr_id, codigo, final_code, n_steps, final_code NOT IN (FROM live) AS is_dead_end
FROM ({{coded_addresses}}) JOIN walks USING (codigo)
WHERE final_code NOT IN (SELECT old_code FROM retired)
