-- describe_survey: independent DuckDB statement of the result, ranking row by row.
, sq AS (SELECT var_name FROM vcat WHERE var_type IN ('NOMINAL', 'ORDINAL', 'DICHOTOMOUS') AND strpos(var_name, '_') = 0
         AND var_name IN (SELECT var FROM answer_cols)),
based AS (SELECT l.* FROM long l JOIN sq ON sq.var_name = l.var WHERE l.var IN ('A101', 'A601', 'A602') OR l.cohort = 'user'),
dec AS (SELECT b.survey_code, b.var, coalesce(v.meaning, 'Missing') AS meaning
        FROM based b LEFT JOIN valcat v ON v.var_name = b.var AND v.code = coalesce(b.value, -9)),
lab AS (SELECT survey_code, var, (CASE WHEN strpos(meaning, ': ') > 0 THEN substr(meaning, strpos(meaning, ': ') + 2) ELSE meaning END) AS t FROM dec),
al AS (SELECT survey_code, var, coalesce((SELECT arg_max(short_label, line_no) FROM label_aliases la WHERE la.long_label = lab.t AND (la.scope = lab.var OR la.scope = split_part(lab.var, '_', 1) OR la.scope = '*')), lab.t) AS answer FROM lab),
fq AS (SELECT survey_code, var, answer, count(*) AS n FROM al GROUP BY ALL)
, fb AS (SELECT *, sum(n) OVER (PARTITION BY survey_code, var) AS base FROM fq)
, singles AS (SELECT survey_code, var, answer, CAST(n AS BIGINT) AS n, CAST(base AS BIGINT) AS base, (round_even(((CAST(n AS DOUBLE) / nullif(CAST(base AS DOUBLE), 0) * 100)) * 100, 0) / 100 + 0.0) AS pct,
       CAST(row_number() OVER (PARTITION BY survey_code, var ORDER BY n DESC, answer) AS INTEGER) AS position
FROM fb)
, bc AS (SELECT * FROM (VALUES ('A203', 'user'), ('A302', 'user'), ('A305', 'user'), ('A501', 'non_user')) t(battery, cohort)),
tk AS (SELECT l.survey_code, bc.battery, l.var AS item, count(*) FILTER (WHERE l.value = 2) AS n
       FROM long l JOIN bc ON bc.battery = split_part(l.var, '_', 1) AND strpos(l.var, '_') > 0 AND bc.cohort = l.cohort GROUP BY ALL),
multi AS (SELECT tk.survey_code, tk.battery, tk.item, d.display AS option, CAST(tk.n AS BIGINT) AS n,
          CAST(sum(tk.n) OVER (PARTITION BY tk.survey_code, tk.battery) AS BIGINT) AS base, d.stripped,
          CAST(row_number() OVER (PARTITION BY tk.survey_code, tk.battery ORDER BY d.position NULLS LAST, d.column_no, tk.item) AS INTEGER) AS position
          FROM tk JOIN display d ON d.var = tk.item)

, mlab AS (SELECT survey_code, battery, n, base, CASE WHEN strpos(stripped, 'Andere') > 0 THEN 'Andere' ELSE coalesce((SELECT arg_max(short_label, line_no) FROM label_aliases la WHERE la.long_label = stripped AND (la.scope = item OR la.scope = split_part(item, '_', 1) OR la.scope = '*')), stripped) END AS label
          FROM multi WHERE battery IN ('A203', 'A501')),
summed AS (SELECT survey_code, battery, label, sum(n) AS n FROM mlab GROUP BY ALL),
bases AS (SELECT survey_code, battery, max(base) AS base FROM mlab GROUP BY ALL),
merged AS (SELECT b.survey_code, b.battery, c.category AS option, CAST(s.n AS BIGINT) AS n, CAST(b.base AS BIGINT) AS base,
           (round_even(((CAST(s.n AS DOUBLE) / nullif(CAST(b.base AS DOUBLE), 0) * 100)) * 10, 0) / 10 + 0.0) AS pct, CAST(c.position AS INTEGER) AS position
           FROM bases b JOIN category_order c ON c.var_name = b.battery
           LEFT JOIN summed s ON s.survey_code = b.survey_code AND s.battery = b.battery AND s.label = c.category)
SELECT survey_code, 'single' AS kind, var, answer, n, base, pct, position FROM singles
UNION ALL SELECT survey_code, 'multi', battery, option, n, base, (round_even(((CAST(n AS DOUBLE) / nullif(CAST(base AS DOUBLE), 0) * 100)) * 100, 0) / 100 + 0.0), position FROM multi WHERE battery IN ('A302', 'A305')
UNION ALL SELECT survey_code, 'merged', battery, option, n, base, pct, position FROM merged
