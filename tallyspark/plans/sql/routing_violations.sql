-- routing_violations: independent DuckDB statement of the result, ranking row by row.
SELECT survey_code, var AS var_name, CAST(count(*) AS BIGINT) AS n FROM long l WHERE l.value IS NOT NULL AND NOT (l.var IN ('A101', 'A601', 'A602') OR (split_part(l.var, '_', 1) = 'A501' AND strpos(l.var, '_') > 0 AND l.cohort = 'non_user') OR (NOT (split_part(l.var, '_', 1) = 'A501' AND strpos(l.var, '_') > 0) AND l.cohort = 'user')) GROUP BY ALL
