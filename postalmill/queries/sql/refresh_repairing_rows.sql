WITH repaired AS (
    SELECT regexp_replace(replace(COLUMNS(* EXCLUDE (cod_cidade)), ';', ','), '[\r\n]+', ' ', 'g'),
           cod_cidade
    FROM ({{build_dimension}})
), secrets AS (SELECT rua AS text, 'public-test-salt' AS salt FROM repaired),
stored AS (
    SELECT nullif(replace(COLUMNS(* EXCLUDE (cod_cidade)), '"', ''), ''), cod_cidade
    FROM repaired LEFT JOIN ({{text_tokens}}) ON text = rua
)
SELECT cep AS codigo, pais, uf, cod_cidade, cidade, bairro, rua, token AS rua_hash FROM stored
