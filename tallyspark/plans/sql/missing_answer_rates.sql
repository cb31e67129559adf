-- missing_answer_rates: independent DuckDB statement of the result, ranking row by row.
SELECT survey_code, var, CAST(count(*) AS BIGINT) AS base, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS missing,
       (round_even(((CAST(count(*) FILTER (WHERE value IS NULL) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) * 100)) * 100, 0) / 100 + 0.0) AS pct
FROM long l WHERE (l.var IN ('A101', 'A601', 'A602') OR (split_part(l.var, '_', 1) = 'A501' AND strpos(l.var, '_') > 0 AND l.cohort = 'non_user') OR (NOT (split_part(l.var, '_', 1) = 'A501' AND strpos(l.var, '_') > 0) AND l.cohort = 'user')) GROUP BY ALL
