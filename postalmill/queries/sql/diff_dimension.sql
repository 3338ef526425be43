WITH sides AS (
    SELECT *, 'old' AS side FROM dim_postal UNION ALL SELECT *, 'new' FROM ({{refresh_dimension}})
), counted AS (
    SELECT codigo, pais, uf, cod_cidade, cidade, bairro, rua,
           count(*) FILTER (side = 'old') AS n_old, count(*) FILTER (side = 'new') AS n_new
    FROM sides GROUP BY ALL
)
SELECT *, CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM counted WHERE n_old <> n_new
