WITH held_back AS (SELECT uf FROM ({{refresh_drift_check}}) WHERE alarm)
SELECT * FROM dim_postal o SEMI JOIN held_back h ON h.uf IS NOT DISTINCT FROM o.uf
UNION ALL
SELECT * FROM ({{refresh_dimension}}) f ANTI JOIN held_back h ON h.uf IS NOT DISTINCT FROM f.uf
