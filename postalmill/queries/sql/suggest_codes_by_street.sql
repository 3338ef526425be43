WITH lost AS (SELECT * FROM ({{coded_addresses}}) ANTI JOIN dim_postal USING (codigo)),
pairs AS (
    SELECT addr_id, w.codigo, w.rua, lower(trim(l.rua, ' ')) AS a, lower(trim(w.rua, ' ')) AS b
    FROM lost l JOIN dim_postal w
        ON lower(trim(w.uf, ' ')) = nullif(lower(trim(l.uf, ' ')), '')
        AND lower(trim(w.cidade, ' ')) = nullif(lower(trim(l.cidade, ' ')), '')
    WHERE w.codigo IS NOT NULL AND a <> '' AND b <> ''
), best AS (
    SELECT * FROM ({{pair_distances}})
    QUALIFY row_number() OVER (PARTITION BY addr_id ORDER BY distance, codigo, rua) = 1
)
SELECT addr_id, best.codigo AS suggested_code, best.rua AS suggested_rua, distance
FROM lost LEFT JOIN best USING (addr_id)
