SELECT replace(array_to_string([coalesce(f, '') FOR f IN fields], ';'), '"', '""') AS line,
       len([f FOR f IN fields IF f = '' OR regexp_matches(f, '[;"\r\n]')]) > 0 AS is_lossy
FROM ({{warehouse_fields}})
