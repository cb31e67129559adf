-- clean_responses: independent DuckDB statement of the result, ranking row by row.
SELECT * FROM clean
