-- codebook_coverage: independent DuckDB statement of the result, ranking row by row.
, cols AS (SELECT var FROM answer_cols UNION ALL SELECT 'A502'),
cat AS (SELECT var_name, arg_max(var_type, line_no) AS var_type, count(*) AS lines FROM var_codebook GROUP BY var_name)
SELECT coalesce(cat.var_name, cols.var) AS var_name, cat.var_name IS NOT NULL AS in_catalogue, cols.var IS NOT NULL AS in_data,
       cat.var_type, CAST(coalesce(cat.lines, 0) AS BIGINT) AS duplicate_lines
FROM cat FULL JOIN cols ON cols.var = cat.var_name
