-- labelled_correlations: independent DuckDB statement of the result, ranking row by row.
, kept AS (SELECT row_number() OVER () AS rid, survey_code, A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A401 FROM clean WHERE A301_01 IS NOT NULL AND A301_02 IS NOT NULL AND A301_03 IS NOT NULL AND A301_04 IS NOT NULL AND A301_05 IS NOT NULL AND A301_06 IS NOT NULL AND A301_07 IS NOT NULL AND A301_08 IS NOT NULL AND A401 IS NOT NULL),
kl AS (SELECT rid, survey_code, var, value FROM kept UNPIVOT (value FOR var IN (A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A401))),
kr AS (SELECT rid, survey_code, var, (rank() OVER (PARTITION BY survey_code, var ORDER BY value) + CAST(count(*) OVER (PARTITION BY survey_code, var, value) - 1 AS DOUBLE) / 2) AS r FROM kl),
pairs AS (SELECT a.survey_code, a.var AS var_x, b.var AS var_y, count(*) AS n, covar_pop(a.r, b.r) AS c, var_pop(a.r) AS vx, var_pop(b.r) AS vy
          FROM kr a JOIN kr b ON a.rid = b.rid GROUP BY ALL)
, m AS (SELECT survey_code, var_x, var_y, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN CASE WHEN var_x = var_y THEN 1.0 ELSE least(1.0, greatest(-1.0, c / sqrt(vx * vy))) END END AS rho
FROM pairs)
SELECT m.survey_code, m.var_x, m.var_y, dx.display AS name_x, dy.display AS name_y, m.n, m.rho
FROM m JOIN display dx ON dx.var = m.var_x JOIN display dy ON dy.var = m.var_y
