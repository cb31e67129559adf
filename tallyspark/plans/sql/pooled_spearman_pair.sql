-- pooled_spearman_pair: independent DuckDB statement of the result, ranking row by row.
, p AS (SELECT  A202 AS x, A401 AS y FROM clean WHERE A202 IS NOT NULL AND A401 IS NOT NULL),
r AS (SELECT  (rank() OVER (PARTITION BY 1 ORDER BY x) + CAST(count(*) OVER (PARTITION BY 1, x) - 1 AS DOUBLE) / 2) AS rx, (rank() OVER (PARTITION BY 1 ORDER BY y) + CAST(count(*) OVER (PARTITION BY 1, y) - 1 AS DOUBLE) / 2) AS ry FROM p),
s AS (SELECT count(*) AS n, covar_pop(rx, ry) AS c, var_pop(rx) AS vx, var_pop(ry) AS vy FROM r)
SELECT 'A202' AS var_x, 'A401' AS var_y, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN least(1.0, greatest(-1.0, c / sqrt(vx * vy))) END AS rho FROM s
