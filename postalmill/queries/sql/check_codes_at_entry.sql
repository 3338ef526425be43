WITH valid AS (
    SELECT DISTINCT * FROM street_changes
    WHERE log_nu IS NOT NULL AND operacao IN ('INS', 'UPD', 'DEL')
), counted AS (
    SELECT addr_id, entered_at, codigo,
           (SELECT count(*) FROM log_logradouro s WHERE s.cep = a.codigo AND NOT EXISTS (
                FROM valid v WHERE v.log_nu = s.log_nu AND v.changed_at <= a.entered_at
           )) + (
               SELECT count(*) FROM valid c
               WHERE c.cep = a.codigo AND c.operacao <> 'DEL' AND c.changed_at <= a.entered_at
               AND NOT EXISTS (
                   FROM valid v WHERE v.log_nu = c.log_nu AND v.changed_at <= a.entered_at
                   AND (v.changed_at, v.change_id) > (c.changed_at, c.change_id)
           )) AS n_streets_then,
           (SELECT count(*) FROM ({{apply_street_changes}}) s WHERE s.cep = a.codigo) AS n_streets_now,
           EXISTS (FROM ({{fallback_places}}) p WHERE p.cep = a.codigo) AS is_fallback
    FROM ({{coded_addresses}}) a
)
SELECT * EXCLUDE (is_fallback), n_streets_then > 0 OR is_fallback AS valid_then,
       n_streets_now > 0 OR is_fallback AS valid_now
FROM counted
