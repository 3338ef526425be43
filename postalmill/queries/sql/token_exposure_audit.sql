WITH seen AS (SELECT DISTINCT codigo, rua_hash FROM dim_postal WHERE codigo <> '' AND rua_hash <> ''),
known AS (SELECT DISTINCT codigo, rua FROM dim_postal WHERE codigo <> '' AND rua <> ''),
tokens AS (SELECT rua_hash, count(*) AS n_codes FROM seen GROUP BY ALL),
shared AS (SELECT rua_hash, rua, count(*) AS n_codes FROM seen JOIN known USING (codigo) GROUP BY ALL)
SELECT rua_hash, n_codes, count(rua) AS n_candidates, count(rua) = 1 AS is_exposed
FROM tokens LEFT JOIN shared USING (rua_hash, n_codes)
GROUP BY rua_hash, n_codes
