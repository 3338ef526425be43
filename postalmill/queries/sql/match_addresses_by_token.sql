WITH fresh AS ({{refresh_dimension}})
SELECT addr_id, codigo, rua_hash,
       (SELECT count(DISTINCT f.codigo) FROM fresh f WHERE f.rua_hash = a.rua_hash) AS n_codes,
       EXISTS (SELECT 1 FROM fresh f WHERE f.rua_hash = a.rua_hash AND f.codigo = a.codigo)
           AS confirmed
FROM ({{addresses_with_tokens}}) a
