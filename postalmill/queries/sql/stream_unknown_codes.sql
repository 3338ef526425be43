SELECT codigo, count(*) AS n_addresses, min(entered_at) AS first_seen, max(entered_at) AS last_seen
FROM ({{coded_addresses}}) ANTI JOIN dim_postal USING (codigo)
WHERE codigo IS NOT NULL GROUP BY codigo
