SELECT 'dim_postal_backup' AS table_name, * FROM ({{backup_dimension}})
UNION ALL
SELECT 'dim_postal', * FROM ({{refresh_dimension}})
