-- PBKDF2-HMAC-SHA1, spelled out, for the non-empty texts of a relation secrets(text, salt).
-- The salt must be ASCII, whose UTF-16LE form is each byte followed by a zero.
WITH keyed AS (
    SELECT DISTINCT text, regexp_replace(hex(encode(salt)), '(..)', '\100', 'g') AS salt_hex,
           unhex(rpad(CASE WHEN octet_length(encode(text)) > 64 THEN sha1(encode(text))
                           ELSE hex(encode(text)) END, 128, '0'))::BIT AS block
    FROM secrets WHERE text <> ''
), padded AS (
    SELECT text, salt_hex, hex(xor(block, unhex(repeat('36', 64))::BIT)::BLOB) AS i,
           hex(xor(block, unhex(repeat('5C', 64))::BIT)::BLOB) AS o
    FROM keyed
),
mac1 AS (SELECT *, sha1(unhex(o || sha1(unhex(i || salt_hex || '00000001')))) AS u1 FROM padded),
mac2 AS (SELECT *, sha1(unhex(o || sha1(unhex(i || u1)))) AS u2 FROM mac1),
mac3 AS (SELECT *, sha1(unhex(o || sha1(unhex(i || u2)))) AS u3 FROM mac2),
mac4 AS (SELECT *, sha1(unhex(o || sha1(unhex(i || u3)))) AS u4 FROM mac3)
SELECT text, left(to_base64(xor(xor(unhex(u1)::BIT, unhex(u2)::BIT),
                                xor(unhex(u3)::BIT, unhex(u4)::BIT))::BLOB), 20) AS token
FROM mac4
