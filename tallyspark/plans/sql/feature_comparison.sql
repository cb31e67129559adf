-- feature_comparison: independent DuckDB statement of the result, ranking row by row.
, ui AS (SELECT l.survey_code, l.var AS item, split_part(l.var, '_', 1) AS battery, count(*) AS rows,
         count(l.value) AS answered, count(*) FILTER (WHERE l.value = 2) AS ticked, count(*) FILTER (WHERE l.value IN (1, 2)) AS top
         FROM long l WHERE l.cohort = 'user' AND strpos(l.var, '_') > 0 GROUP BY ALL),
topbox AS (SELECT ui.survey_code, ui.item, d.display AS feature, CAST(top AS BIGINT) AS n, CAST(answered AS BIGINT) AS base,
           coalesce((round_even(((CAST(top AS DOUBLE) / nullif(CAST(answered AS DOUBLE), 0) * 100)) * 100, 0) / 100 + 0.0), 0.0) AS pct, d.column_no
           FROM ui JOIN display d ON d.var = ui.item WHERE ui.battery = 'A301'),
cases AS (SELECT ui.survey_code, ui.battery, ui.item, d.display AS feature, CAST(ticked AS BIGINT) AS n, CAST(rows AS BIGINT) AS base,
          (CAST(ticked AS DOUBLE) / nullif(CAST(rows AS DOUBLE), 0) * 100) AS pct
          FROM ui JOIN display d ON d.var = ui.item WHERE ui.battery IN ('A302', 'A305')),
comp AS (SELECT t.survey_code, t.feature, t.pct AS top_box_pct, p.pct AS priority_pct, f.pct AS fulfilled_pct,
         p.pct - f.pct AS gap, CAST(row_number() OVER (PARTITION BY t.survey_code ORDER BY t.column_no, t.feature) AS INTEGER) AS position
         FROM topbox t JOIN cases p ON p.survey_code = t.survey_code AND p.feature = t.feature AND p.battery = 'A302'
         JOIN cases f ON f.survey_code = t.survey_code AND f.feature = t.feature AND f.battery = 'A305')
SELECT * FROM comp
