-- item_display_names: independent DuckDB statement of the result, ranking row by row.
SELECT var AS var_name, label, stripped, display FROM display
