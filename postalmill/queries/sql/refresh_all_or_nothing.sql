WITH checked AS (
    SELECT count(*) AS n_candidates,
           count(*) FILTER (regexp_matches(concat(cep, uf, cidade, bairro, rua), '[;\r\n]')) AS n_bad,
           (SELECT count(*) FROM dim_postal) AS n_before
    FROM ({{build_dimension}})
)
SELECT if(n_bad = 0, 'loaded', 'rejected') AS status, n_candidates, n_bad, n_before,
       if(n_bad = 0, n_candidates, n_before) AS n_after
FROM checked
