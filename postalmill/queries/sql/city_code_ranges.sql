WITH owners AS (
    SELECT codigo, min(cod_cidade) AS cod_cidade FROM dim_postal
    WHERE regexp_full_match(codigo, '[0-9]{8}') AND cod_cidade IS NOT NULL GROUP BY codigo
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY codigo)
              - row_number() OVER (PARTITION BY cod_cidade ORDER BY codigo) AS run
    FROM owners
)
SELECT min(codigo) AS first_code, max(codigo) AS last_code, cod_cidade, count(*) AS n_codes
FROM numbered GROUP BY cod_cidade, run
