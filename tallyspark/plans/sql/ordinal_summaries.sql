-- ordinal_summaries: independent DuckDB statement of the result, ranking row by row.
, ov AS (SELECT var_name FROM vcat WHERE var_type = 'ORDINAL' AND strpos(var_name, '_') = 0 AND var_name IN (SELECT var FROM answer_cols)),
uv AS (SELECT l.survey_code, l.var, CAST(trunc(l.value) AS DOUBLE) AS v FROM long l JOIN ov ON ov.var_name = l.var WHERE l.cohort = 'user' AND l.value IS NOT NULL)
SELECT survey_code, var, CAST(count(*) AS BIGINT) AS n, avg(v) AS mean, CAST(median(v) AS DOUBLE) AS median, CASE WHEN count(*) >= 2 THEN stddev_samp(v) END AS std
FROM uv GROUP BY ALL
