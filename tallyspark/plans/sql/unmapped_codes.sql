-- unmapped_codes: independent DuckDB statement of the result, ranking row by row.
SELECT l.survey_code, l.var, l.value, CAST(count(*) AS BIGINT) AS n FROM long l
WHERE l.value IS NOT NULL AND l.var IN (SELECT var_name FROM valcat)
  AND NOT EXISTS (SELECT 1 FROM valcat v WHERE v.var_name = l.var AND v.code = l.value)
GROUP BY ALL
