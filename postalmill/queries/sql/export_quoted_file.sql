SELECT array_to_string([
    CASE WHEN f = '' OR regexp_matches(f, '[;"\r\n]') THEN '"' || replace(f, '"', '""') || '"'
         ELSE coalesce(f, '') END
    FOR f IN fields
], ';') AS record
FROM ({{warehouse_fields}})
