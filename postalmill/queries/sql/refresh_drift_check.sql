WITH sides AS (
    SELECT *, 'old' AS side FROM dim_postal UNION ALL SELECT *, 'new' FROM ({{refresh_dimension}})
), states AS (
    SELECT uf, count(*) FILTER (side = 'old') AS n_old_rows,
           count(*) FILTER (side = 'new') AS n_new_rows, count(DISTINCT codigo) AS n_either,
           count(DISTINCT codigo) FILTER (side = 'old') AS n_old,
           count(DISTINCT codigo) FILTER (side = 'new') AS n_new
    FROM sides GROUP BY uf
)
SELECT uf, n_old_rows, n_new_rows, n_old + n_new - n_either AS n_kept, n_either - n_old AS n_added,
       n_either - n_new AS n_lost, n_lost * 100 > n_old * 5 AS alarm
FROM states
