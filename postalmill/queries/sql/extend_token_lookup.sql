WITH secrets AS (
    SELECT replace(concat(tlo_tx, ' ', log_no), ';', ',') AS text, 'public-test-salt' AS salt,
           bool_and(is_change) AS is_new
    FROM (SELECT tlo_tx, log_no, false AS is_change FROM log_logradouro
          UNION ALL SELECT tlo_tx, log_no, true FROM street_changes)
    GROUP BY text
)
SELECT text AS rua, token AS rua_hash, is_new FROM secrets JOIN ({{text_tokens}}) USING (text)
