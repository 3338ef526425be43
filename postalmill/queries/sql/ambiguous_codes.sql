SELECT codigo, count(*) AS n_rows, count(DISTINCT uf) AS n_states,
       count(DISTINCT cod_cidade) AS n_cities, count(DISTINCT bairro) AS n_districts,
       count(DISTINCT rua) AS n_streets,
       CASE WHEN n_states > 1 THEN 'state' WHEN n_cities > 1 THEN 'city'
            WHEN n_districts > 1 THEN 'district' WHEN n_streets > 1 THEN 'street'
            ELSE 'none' END AS conflict
FROM dim_postal WHERE codigo IS NOT NULL
GROUP BY codigo HAVING n_rows > 1
