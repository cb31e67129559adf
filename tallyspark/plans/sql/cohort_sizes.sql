-- cohort_sizes: independent DuckDB statement of the result, ranking row by row.
, cz AS (SELECT DISTINCT survey_code FROM coh),
cs AS (SELECT * FROM (VALUES ('user'), ('non_user'), ('none')) t(cohort)),
cnt AS (SELECT survey_code, cohort, count(*) AS n FROM coh GROUP BY ALL),
tot AS (SELECT survey_code, count(*) AS total FROM coh GROUP BY ALL)
SELECT cz.survey_code, cs.cohort, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n,
       (round_even((CAST(coalesce(cnt.n, 0) AS DOUBLE) * 100 / CAST(tot.total AS DOUBLE)) * 100, 0) / 100 + 0.0) AS pct
FROM cz CROSS JOIN cs LEFT JOIN cnt ON cnt.survey_code = cz.survey_code AND cnt.cohort = cs.cohort
JOIN tot ON tot.survey_code = cz.survey_code
