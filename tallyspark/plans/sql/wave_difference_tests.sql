-- wave_difference_tests: independent DuckDB statement of the result, ranking row by row.
, v AS (SELECT survey_code, A401 AS value FROM coh WHERE cohort = 'user' AND A401 IS NOT NULL),
rk AS (SELECT *, (rank() OVER (PARTITION BY 1 ORDER BY value) + CAST(count(*) OVER (PARTITION BY 1, value) - 1 AS DOUBLE) / 2) AS r FROM v),
nn AS (SELECT CAST(count(*) AS DOUBLE) AS nn FROM rk),
ties AS (SELECT coalesce(sum(t * t * t - t), 0) AS ties FROM (SELECT value, CAST(count(*) AS DOUBLE) AS t FROM rk GROUP BY ALL)),
g AS (SELECT survey_code, CAST(count(*) AS DOUBLE) AS n_g, sum(r) AS r_g FROM rk GROUP BY ALL),
kw0 AS (SELECT CAST(count(*) AS INTEGER) AS k, any_value(nn.nn) AS nn, any_value(ties.ties) AS ties,
        sum(g.n_g * (g.r_g / g.n_g - (nn.nn + 1) / 2) * (g.r_g / g.n_g - (nn.nn + 1) / 2)) AS ss FROM g, nn, ties),
kw1 AS (SELECT *, CASE WHEN k >= 2 AND 1 - ties / (nn * nn * nn - nn) <> 0 THEN 12 / (nn * (nn + 1)) * ss / (1 - ties / (nn * nn * nn - nn)) END AS h FROM kw0)
SELECT 'A401' AS item, k, CAST(coalesce(nn, 0) AS BIGINT) AS n, h, CASE WHEN k >= 2 THEN (CASE WHEN (h / 2) IS NULL OR ((k - 1) / 2.0) IS NULL THEN NULL WHEN (h / 2) <= 0 THEN 1.0 WHEN (h / 2) > 400 THEN 0.0 ELSE greatest(0.0, 1 - (SELECT sum(exp((((k - 1) / 2.0) + j) * ln(h / 2) - (h / 2) - lgamma(((k - 1) / 2.0) + j + 1))) FROM range(500) r(j))) END) END AS p_value,
       CASE WHEN k >= 2 AND nn > k THEN (h - k + 1) / (nn - k) END AS eta2 FROM kw1
