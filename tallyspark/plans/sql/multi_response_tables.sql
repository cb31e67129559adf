-- multi_response_tables: independent DuckDB statement of the result, ranking row by row.
, bc AS (SELECT * FROM (VALUES ('A203', 'user'), ('A302', 'user'), ('A305', 'user'), ('A501', 'non_user')) t(battery, cohort)),
tk AS (SELECT l.survey_code, bc.battery, l.var AS item, count(*) FILTER (WHERE l.value = 2) AS n
       FROM long l JOIN bc ON bc.battery = split_part(l.var, '_', 1) AND strpos(l.var, '_') > 0 AND bc.cohort = l.cohort GROUP BY ALL),
multi AS (SELECT tk.survey_code, tk.battery, tk.item, d.display AS option, CAST(tk.n AS BIGINT) AS n,
          CAST(sum(tk.n) OVER (PARTITION BY tk.survey_code, tk.battery) AS BIGINT) AS base, d.stripped,
          CAST(row_number() OVER (PARTITION BY tk.survey_code, tk.battery ORDER BY d.position NULLS LAST, d.column_no, tk.item) AS INTEGER) AS position
          FROM tk JOIN display d ON d.var = tk.item)
SELECT survey_code, battery, item, option, n, base, (round_even(((CAST(n AS DOUBLE) / nullif(CAST(base AS DOUBLE), 0) * 100)) * 100, 0) / 100 + 0.0) AS pct, position FROM multi
