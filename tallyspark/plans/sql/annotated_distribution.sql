-- annotated_distribution: independent DuckDB statement of the result, ranking row by row.
, sq AS (SELECT var_name FROM vcat WHERE var_type IN ('NOMINAL', 'ORDINAL', 'DICHOTOMOUS') AND strpos(var_name, '_') = 0
         AND var_name IN (SELECT var FROM answer_cols)),
based AS (SELECT l.* FROM long l JOIN sq ON sq.var_name = l.var WHERE l.var IN ('A101', 'A601', 'A602') OR l.cohort = 'user'),
dec AS (SELECT b.survey_code, b.var, coalesce(v.meaning, 'Missing') AS meaning
        FROM based b LEFT JOIN valcat v ON v.var_name = b.var AND v.code = coalesce(b.value, -9)),
lab AS (SELECT survey_code, var, (CASE WHEN strpos(meaning, ': ') > 0 THEN substr(meaning, strpos(meaning, ': ') + 2) ELSE meaning END) AS t FROM dec),
al AS (SELECT survey_code, var, coalesce((SELECT arg_max(short_label, line_no) FROM label_aliases la WHERE la.long_label = lab.t AND (la.scope = lab.var OR la.scope = split_part(lab.var, '_', 1) OR la.scope = '*')), lab.t) AS answer FROM lab),
fq AS (SELECT survey_code, var, answer, count(*) AS n FROM al GROUP BY ALL)
, fb AS (SELECT *, sum(n) OVER (PARTITION BY survey_code, var) AS base FROM fq),
tabs AS (SELECT DISTINCT survey_code, var FROM fq),
grid AS (SELECT t.survey_code, t.var, c.category AS answer, c.position FROM tabs t JOIN category_order c ON c.var_name = t.var),
conf AS (SELECT g.*, CAST(coalesce(f.n, 0) AS BIGINT) AS n FROM grid g LEFT JOIN fq f ON f.survey_code = g.survey_code AND f.var = g.var AND f.answer = g.answer),
fullt AS (SELECT survey_code, var, answer, n, CAST(sum(n) OVER (PARTITION BY survey_code, var) AS BIGINT) AS base, position FROM conf),
fs AS (SELECT survey_code, var, answer, n, base, (round_even(((CAST(n AS DOUBLE) / nullif(CAST(base AS DOUBLE), 0) * 100)) * 100, 0) / 100 + 0.0) AS pct, CAST(position AS INTEGER) AS position FROM fullt)
SELECT survey_code, var, answer, n, pct, position, CAST(position AS VARCHAR) || ': ' || answer AS legend,
       CASE WHEN pct IS NOT NULL THEN printf('%.1f', round_even(pct * 10, 0) / 10) END AS annotation
FROM fs
