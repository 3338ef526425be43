WITH fresh AS ({{refresh_dimension}}),
changed AS (SELECT DISTINCT codigo FROM ({{diff_dimension}}))
SELECT o.*, 'kept' AS action
FROM dim_postal o ANTI JOIN changed c ON c.codigo IS NOT DISTINCT FROM o.codigo
UNION ALL
SELECT f.*, if(EXISTS (SELECT 1 FROM dim_postal o WHERE o.codigo IS NOT DISTINCT FROM f.codigo),
               'replaced', 'inserted')
FROM fresh f SEMI JOIN changed c ON c.codigo IS NOT DISTINCT FROM f.codigo
