WITH valid AS (
    SELECT DISTINCT * FROM street_changes
    WHERE log_nu IS NOT NULL AND operacao IN ('INS', 'UPD', 'DEL')
), marked AS (
    SELECT *, operacao <> 'DEL' AND (
        coalesce(lag(operacao) OVER street, 'DEL') = 'DEL'
        OR lag([cep, tlo_tx, log_no]) OVER street IS DISTINCT FROM [cep, tlo_tx, log_no]
    ) AS starts
    FROM valid WINDOW street AS (PARTITION BY log_nu ORDER BY changed_at, change_id)
)
SELECT log_nu, (row_number() OVER (PARTITION BY log_nu ORDER BY changed_at, change_id))::INT
           AS version_no,
       cep, tlo_tx, log_no, changed_at AS valid_from,
       (SELECT min(n.changed_at) FROM marked n
        WHERE n.log_nu = m.log_nu AND (n.starts OR n.operacao = 'DEL')
          AND (n.changed_at, n.change_id) > (m.changed_at, m.change_id)) AS valid_to
FROM marked m WHERE starts
