-- The manifest. DuckDB has no CRC-32, so it is computed byte by byte with the usual table.
WITH built AS ({{build_dimension_ignoring_case}}),
secrets AS (SELECT rua AS text, 'public-test-salt' AS salt FROM built),
lines AS (
    SELECT nullif(replace(uf, '"', ''), '') AS uf,
           hex(replace(concat(cep, ';', pais, ';', uf, ';', cod_cidade, ';', cidade, ';', bairro,
                              ';', rua, ';', token, chr(13), chr(10)), '"', '')) AS digits
    FROM built LEFT JOIN ({{text_tokens}}) ON text = rua
    WHERE NOT regexp_matches(concat(cep, built.uf, cidade, bairro, rua), '[;\r\n]')
)
SELECT uf, count(*) AS n_rows, sum(length(digits) // 2)::BIGINT AS n_bytes,
       sum(xor(4294967295, list_reduce(
           [('0x' || digits[i:i + 1])::BIGINT FOR i IN range(1, length(digits), 2)],
           lambda crc, byte: xor(crc >> 8, list_extract(
               [list_reduce(range(8), lambda c, _: xor(c >> 1, (c & 1) * 3988292384), n)
                FOR n IN range(256)],
               (xor(crc, byte) & 255) + 1)),
           4294967295
       )))::BIGINT AS checksum
FROM lines GROUP BY uf
