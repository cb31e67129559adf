-- single_question_list: independent DuckDB statement of the result, ranking row by row.
SELECT var_name, var_type, CASE WHEN var_name IN ('A101', 'A601', 'A602') THEN 'all' ELSE 'users' END AS base_rule, position
FROM vcat WHERE var_type IN ('NOMINAL', 'ORDINAL', 'DICHOTOMOUS')
  AND NOT (starts_with(var_name, 'A203_') OR starts_with(var_name, 'A301_') OR starts_with(var_name, 'A302_') OR starts_with(var_name, 'A305_') OR starts_with(var_name, 'A501_'))
