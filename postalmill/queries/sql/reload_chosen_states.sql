SELECT * FROM ({{refresh_dimension}}) WHERE uf IN ('VZ', 'QN')
UNION ALL
SELECT * FROM dim_postal WHERE uf IS NULL OR uf NOT IN ('VZ', 'QN')
