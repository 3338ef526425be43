WITH RECURSIVE spellings AS (
    SELECT bai_nu_ini, lower(trim(log_no, ' ')) AS spelling, count(*) AS n_rows
    FROM log_logradouro WHERE bai_nu_ini IS NOT NULL AND trim(log_no, ' ') <> '' GROUP BY ALL
), eligible AS (FROM spellings WHERE length(spelling) >= 8 AND NOT regexp_matches(spelling, '[0-9]')),
pairs AS (
    SELECT bai_nu_ini, x.spelling AS a, y.spelling AS b FROM eligible x JOIN eligible y USING (bai_nu_ini)
    WHERE abs(length(x.spelling) - length(y.spelling)) <= 1
), links AS (FROM ({{pair_distances}}) WHERE distance = 1),
reached(bai_nu_ini, spelling, member) AS (
    SELECT bai_nu_ini, spelling, spelling FROM spellings
    UNION
    SELECT r.bai_nu_ini, r.spelling, l.b
    FROM reached r JOIN links l ON l.bai_nu_ini = r.bai_nu_ini AND l.a = r.member
)
SELECT r.bai_nu_ini, r.spelling, first(member ORDER BY n_rows DESC, member) AS standard,
       count(*) AS n_spellings
FROM reached r JOIN spellings m ON m.bai_nu_ini = r.bai_nu_ini AND m.spelling = r.member
GROUP BY r.bai_nu_ini, r.spelling
