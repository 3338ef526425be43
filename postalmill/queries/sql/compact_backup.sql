WITH saved AS (SELECT *, count(*) AS n_copies FROM dim_postal_backup GROUP BY ALL)
SELECT *, EXISTS (
    SELECT 1 FROM dim_postal w
    WHERE [w.codigo, w.pais, w.uf, w.cod_cidade::VARCHAR, w.cidade, w.bairro, w.rua, w.rua_hash]
        IS NOT DISTINCT FROM
          [s.codigo, s.pais, s.uf, s.cod_cidade::VARCHAR, s.cidade, s.bairro, s.rua, s.rua_hash]
) AS is_current
FROM saved s
