WITH pairs AS (SELECT nullif(rua, '') AS street, nullif(rua_hash, '') AS token FROM dim_postal),
problems AS (
    SELECT 'no_token' AS problem, street AS subject, count(*) AS n
    FROM pairs WHERE token IS NULL GROUP BY street
    UNION ALL SELECT 'no_street', token, count(*) FROM pairs WHERE street IS NULL GROUP BY token
    UNION ALL SELECT 'malformed', token, count(*)
    FROM pairs WHERE NOT regexp_full_match(token, '[A-Za-z0-9+/]{20}') GROUP BY token
    UNION ALL SELECT 'many_tokens', street, count(DISTINCT token) AS n
    FROM pairs GROUP BY street HAVING n > 1
    UNION ALL SELECT 'many_streets', token, count(DISTINCT street) AS n
    FROM pairs GROUP BY token HAVING n > 1
)
SELECT * FROM problems WHERE subject IS NOT NULL
