WITH RECURSIVE moves AS (
    SELECT cep_ant, cep, dense_rank() OVER (ORDER BY changed_at, change_id) AS moment
    FROM street_changes WHERE operacao = 'UPD' AND cep_ant <> '' AND cep <> '' AND cep_ant <> cep
), departures AS (
    SELECT cep_ant AS old_code, arg_max(cep, moment) AS next_code, max(moment) AS left_at
    FROM moves GROUP BY cep_ant
), successors AS (
    FROM departures WHERE NOT EXISTS (SELECT 1 FROM moves WHERE cep = old_code AND moment > left_at)
), chains(old_code, next_code, final_code, n_steps) AS (
    SELECT old_code, next_code, next_code, 1 FROM successors
    UNION ALL
    SELECT c.old_code, c.next_code, s.next_code, n_steps + 1
    FROM chains c JOIN successors s ON s.old_code = c.final_code
)
SELECT * FROM chains WHERE final_code NOT IN (SELECT old_code FROM successors)
