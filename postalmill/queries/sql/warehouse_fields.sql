-- Each warehouse row as a list of texts.
SELECT [codigo, pais, uf, cod_cidade::VARCHAR, cidade, bairro, rua, rua_hash] AS fields FROM dim_postal
