-- Each address once, with the code that was meant.
SELECT * EXCLUDE (digits),
       CASE length(digits) WHEN 8 THEN digits WHEN 7 THEN '0' || digits END AS codigo
FROM (SELECT DISTINCT *, regexp_replace(cep, '[^0-9]', '', 'g') AS digits FROM address_records)
