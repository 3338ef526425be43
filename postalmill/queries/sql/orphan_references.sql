WITH targets AS ({{lookup_rows}})
SELECT table_name, record_nu, column_name, number AS ref_nu,
       CASE WHEN number IS NULL THEN 'no_value'
            WHEN EXISTS (SELECT 1 FROM targets t WHERE t.target = k.target AND t.number = k.number)
            THEN 'other_state' ELSE 'missing' END AS problem
FROM ({{foreign_keys}}) k ANTI JOIN targets USING (target, number, ufe_sg)
