WITH RECURSIVE parents AS (
    SELECT loc_nu, min(loc_nu_sub) FILTER (
        loc_nu_sub <> loc_nu AND loc_nu_sub IN (SELECT loc_nu FROM log_localidade)
    ) AS parent
    FROM log_localidade WHERE loc_nu IS NOT NULL GROUP BY loc_nu
), rooted(loc_nu, root_nu, depth) AS (
    SELECT loc_nu, loc_nu, 0 FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.loc_nu, root_nu, depth + 1 FROM rooted r JOIN parents p ON p.parent = r.loc_nu
)
SELECT loc_nu, root_nu, depth, root_nu IS NULL AS in_loop FROM parents LEFT JOIN rooted USING (loc_nu)
