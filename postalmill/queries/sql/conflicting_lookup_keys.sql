SELECT target AS table_name, number AS key_nu, count(*) AS n_rows,
       count(DISTINCT [ufe_sg, name]) AS n_variants,
       (SELECT count(*) FROM ({{foreign_keys}}) k
        WHERE k.target = t.target AND k.number = t.number AND k.table_name <> 'log_bairro'
       ) AS n_referring
FROM ({{lookup_rows}}) t
WHERE number IS NOT NULL
GROUP BY target, number HAVING count(*) > 1
