SELECT * REPLACE (replace(rua, ';', ',') AS rua)
FROM (SELECT DISTINCT * EXCLUDE (source) FROM ({{candidate_rows}}))
