WITH secrets AS (SELECT rua AS text, 'public-test-salt-2' AS salt FROM dim_postal)
SELECT w.* REPLACE (token AS rua_hash), w.rua_hash AS old_hash
FROM dim_postal w LEFT JOIN ({{text_tokens}}) ON text = rua
