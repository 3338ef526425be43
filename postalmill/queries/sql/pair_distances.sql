-- The rows of a relation pairs(a, b) that are at most two edits apart, with their distance.
-- DuckDB counts edits of bytes, so each code point of a pair is first given a one-byte stand-in.
SELECT * FROM (
    SELECT * EXCLUDE (alphabet, stand_ins),
           levenshtein(translate(a, alphabet, stand_ins), translate(b, alphabet, stand_ins))::INT
               AS distance
    FROM (SELECT *, array_to_string(list_distinct(string_split(a || b, '')), '') AS alphabet,
                 array_to_string([chr(i::INT) FOR i IN range(1, 128)], '') AS stand_ins
          FROM pairs WHERE levenshtein(a, b) <= 8)
) WHERE distance <= 2
