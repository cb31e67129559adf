-- decoded_answers: independent DuckDB statement of the result, ranking row by row.
SELECT l.export_file, l.row_no, l.survey_code, l.var, l.value, coalesce(v.meaning, (CASE WHEN l.value = floor(l.value) THEN CAST(CAST(l.value AS BIGINT) AS VARCHAR) ELSE CAST(l.value AS VARCHAR) END)) AS label, v.meaning IS NOT NULL AS mapped
FROM long l LEFT JOIN valcat v ON v.var_name = l.var AND v.code = l.value
WHERE strpos(l.var, '_') = 0 AND l.value IS NOT NULL
