-- category_share_by_wave: independent DuckDB statement of the result, ranking row by row.
, sq AS (SELECT var_name FROM vcat WHERE var_type IN ('NOMINAL', 'ORDINAL', 'DICHOTOMOUS') AND strpos(var_name, '_') = 0
         AND var_name IN (SELECT var FROM answer_cols)),
based AS (SELECT l.* FROM long l JOIN sq ON sq.var_name = l.var WHERE l.var IN ('A101', 'A601', 'A602') OR l.cohort = 'user'),
dec AS (SELECT b.survey_code, b.var, coalesce(v.meaning, 'Missing') AS meaning
        FROM based b LEFT JOIN valcat v ON v.var_name = b.var AND v.code = coalesce(b.value, -9)),
lab AS (SELECT survey_code, var, (CASE WHEN strpos(meaning, ': ') > 0 THEN substr(meaning, strpos(meaning, ': ') + 2) ELSE meaning END) AS t FROM dec),
al AS (SELECT survey_code, var, coalesce((SELECT arg_max(short_label, line_no) FROM label_aliases la WHERE la.long_label = lab.t AND (la.scope = lab.var OR la.scope = split_part(lab.var, '_', 1) OR la.scope = '*')), lab.t) AS answer FROM lab),
fq AS (SELECT survey_code, var, answer, count(*) AS n FROM al GROUP BY ALL)
, pooled AS (SELECT var, answer, sum(n) AS n, count(*) AS waves FROM fq GROUP BY ALL),
pb AS (SELECT *, sum(n) OVER (PARTITION BY var) AS base FROM pooled)
SELECT var, answer, CAST(n AS BIGINT) AS n, CAST(base AS BIGINT) AS base, (round_even(((CAST(n AS DOUBLE) / nullif(CAST(base AS DOUBLE), 0) * 100)) * 100, 0) / 100 + 0.0) AS pct,
       CAST(row_number() OVER (PARTITION BY var ORDER BY n DESC, answer) AS INTEGER) AS position, CAST(waves AS BIGINT) AS waves
FROM pb
