SELECT changed_at::DATE AS change_day, ufe_sg, count(*) AS n_changes,
       count(*) FILTER (operacao = 'INS') AS n_inserts,
       count(*) FILTER (operacao = 'UPD') AS n_updates,
       count(*) FILTER (operacao = 'DEL') AS n_deletes,
       n_changes - n_inserts - n_updates - n_deletes AS n_other,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM street_changes)
GROUP BY change_day, ufe_sg
