WITH built AS ({{build_dimension}}),
secrets AS (SELECT rua AS text, 'public-test-salt' AS salt FROM built)
SELECT built.*, token FROM built LEFT JOIN ({{text_tokens}}) ON text = rua
