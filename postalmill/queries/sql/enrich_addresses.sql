SELECT addr_id, a.codigo, count(w.codigo) AS n_matches,
       CASE WHEN count(DISTINCT w.uf) = 1 THEN min(w.uf) END AS uf,
       CASE WHEN count(DISTINCT w.cod_cidade) = 1 THEN min(w.cod_cidade) END AS cod_cidade,
       CASE WHEN count(DISTINCT w.cidade) = 1 THEN min(w.cidade) END AS cidade,
       CASE WHEN count(DISTINCT w.bairro) = 1 THEN min(w.bairro) END AS bairro,
       CASE WHEN count(DISTINCT w.rua) = 1 THEN min(w.rua) END AS rua
FROM ({{coded_addresses}}) a LEFT JOIN dim_postal w ON w.codigo = a.codigo
GROUP BY addr_id, a.codigo
