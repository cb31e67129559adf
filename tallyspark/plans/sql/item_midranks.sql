-- item_midranks: independent DuckDB statement of the result, ranking row by row.
, ul AS (SELECT survey_code, var, value FROM (SELECT survey_code, A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A401 FROM coh WHERE cohort = 'user') UNPIVOT (value FOR var IN (A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A401))),
t AS (SELECT survey_code, var, value, count(*) AS t FROM ul GROUP BY ALL),
b AS (SELECT a.survey_code, a.var, a.value, a.t, (SELECT coalesce(sum(c.t), 0) FROM t c WHERE c.survey_code = a.survey_code AND c.var = a.var AND c.value < a.value) AS below FROM t a)
SELECT survey_code, var, value, CAST(t AS BIGINT) AS t, CAST(below AS BIGINT) AS below, CAST(below AS DOUBLE) + (CAST(t AS DOUBLE) + 1) / 2 AS midrank,
       CAST(t AS DOUBLE) * t * t - t AS tie_term FROM b
