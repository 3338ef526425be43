WITH placed AS (
    SELECT s.* REPLACE (coalesce(
        (SELECT min(l.loc_nu) FROM log_localidade l WHERE l.loc_nu = s.loc_nu),
        (SELECT CASE WHEN count(DISTINCT d.loc_nu) = 1 THEN min(d.loc_nu) END
         FROM log_bairro d SEMI JOIN log_localidade USING (loc_nu) WHERE d.bai_nu = s.bai_nu_ini),
        s.loc_nu
    ) AS loc_nu), s.loc_nu AS old_loc_nu, s.ufe_sg AS old_ufe_sg
    FROM log_logradouro s
), stated AS (
    SELECT s.* REPLACE (coalesce(
        (SELECT CASE WHEN count(DISTINCT d.ufe_sg) = 1 THEN min(d.ufe_sg) END
         FROM log_bairro d JOIN log_localidade l USING (ufe_sg)
         WHERE d.bai_nu = s.bai_nu_ini AND l.loc_nu = s.loc_nu),
        s.ufe_sg
    ) AS ufe_sg)
    FROM placed s
)
SELECT *, EXISTS (FROM log_localidade l WHERE l.loc_nu = s.loc_nu AND l.ufe_sg = s.ufe_sg) AS has_city
FROM stated s
