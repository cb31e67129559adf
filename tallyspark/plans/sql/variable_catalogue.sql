-- variable_catalogue: independent DuckDB statement of the result, ranking row by row.
SELECT var_name, label, var_type, position,
       CASE WHEN strpos(label, ': ') > 0 THEN substr(label, 1, strpos(label, ': ') - 1) END AS "group", (CASE WHEN strpos(label, ': ') > 0 THEN substr(label, strpos(label, ': ') + 2) ELSE label END) AS item
FROM vcat
