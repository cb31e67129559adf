-- long_answers: independent DuckDB statement of the result, ranking row by row.
SELECT export_file, row_no, survey_code, var,
       CASE WHEN strpos(var, '_') > 0 AND split_part(var, '_', 1) IN ('A203', 'A301', 'A302', 'A305', 'A501') THEN split_part(var, '_', 1) END AS battery, value
FROM long
