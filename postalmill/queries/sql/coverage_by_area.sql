SELECT CASE grouping(uf, cod_cidade) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       uf, cod_cidade, count(*) AS n_rows, count(DISTINCT codigo) AS n_codes,
       count(*) FILTER (coalesce(trim(cidade, ' '), '') = '') AS n_no_city,
       count(*) FILTER (coalesce(trim(bairro, ' '), '') = '') AS n_no_district,
       count(*) FILTER (coalesce(trim(rua, ' '), '') = '') AS n_no_street
FROM dim_postal GROUP BY ROLLUP (uf, cod_cidade)
