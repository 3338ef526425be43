WITH editions AS (
    SELECT *, 1 AS edition FROM dim_postal UNION ALL SELECT *, 2 FROM ({{refresh_dimension}})
), places AS (
    SELECT codigo, uf, cod_cidade, bairro, rua,
           min(edition) AS first_update, max(edition) = 2 AS is_current
    FROM editions GROUP BY ALL
)
SELECT row_number() OVER (
    ORDER BY first_update, codigo NULLS FIRST, uf NULLS FIRST, cod_cidade NULLS FIRST,
             bairro NULLS FIRST, rua NULLS FIRST
) AS postal_key, *
FROM places
