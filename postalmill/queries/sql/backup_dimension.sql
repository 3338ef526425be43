SELECT * FROM dim_postal_backup UNION ALL SELECT * FROM dim_postal
