SELECT *, false AS restored FROM dim_postal
UNION ALL
SELECT DISTINCT *, true FROM dim_postal_backup ANTI JOIN dim_postal USING (codigo)
WHERE codigo IS NOT NULL
