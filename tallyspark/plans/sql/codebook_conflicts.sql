-- codebook_conflicts: independent DuckDB statement of the result, ranking row by row.
SELECT 'variable' AS kind, var_name, CAST(NULL AS DOUBLE) AS code, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT label) AS BIGINT) AS variants, CAST(max(line_no) AS BIGINT) AS winner_line
FROM var_codebook GROUP BY var_name HAVING count(*) >= 2
UNION ALL
SELECT 'value', var_name, code, CAST(count(*) AS BIGINT), CAST(count(DISTINCT meaning) AS BIGINT), CAST(max(line_no) AS BIGINT)
FROM (SELECT var_name, CASE WHEN regexp_full_match(trim(response_code, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(response_code, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS code, meaning, line_no FROM value_codebook) WHERE code IS NOT NULL
GROUP BY var_name, code HAVING count(*) >= 2
