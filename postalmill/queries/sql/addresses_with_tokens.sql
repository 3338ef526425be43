WITH secrets AS (
    SELECT replace(rua, ';', ',') AS text, 'public-test-salt' AS salt FROM address_records
)
SELECT a.*, token AS rua_hash
FROM ({{coded_addresses}}) a LEFT JOIN ({{text_tokens}}) ON text = replace(rua, ';', ',')
