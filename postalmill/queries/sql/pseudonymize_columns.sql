WITH secrets AS (
    SELECT unnest([gru_no, gru_endereco]) AS text, 'public-test-salt' AS salt FROM log_grande_usuario
), tokens AS ({{text_tokens}})
SELECT gru_nu, cep, n.token AS name_token, a.token AS address_token
FROM log_grande_usuario
LEFT JOIN tokens n ON n.text = gru_no
LEFT JOIN tokens a ON a.text = gru_endereco
