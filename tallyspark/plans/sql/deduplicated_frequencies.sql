-- deduplicated_frequencies: independent DuckDB statement of the result, ranking row by row.
, keyed AS (SELECT *, lower(trim(respondent_ref, ' ' || chr(9) || chr(10) || chr(13))) AS respondent_key FROM clean WHERE respondent_ref IS NOT NULL),
ranked AS (SELECT *, count(*) OVER (PARTITION BY survey_code, respondent_key) AS submissions,
           row_number() OVER (PARTITION BY survey_code, respondent_key ORDER BY submitted_at DESC NULLS LAST, export_file DESC, row_no DESC) AS rn_latest,
           row_number() OVER (PARTITION BY survey_code, respondent_key ORDER BY submitted_at ASC NULLS FIRST, export_file ASC, row_no ASC) AS rn_first
           FROM keyed),
latest AS (SELECT * EXCLUDE (rn_latest, rn_first) FROM ranked WHERE rn_latest = 1)
, lcoh AS (SELECT *, CASE WHEN A101 = 1 THEN 'user' WHEN A101 = 2 THEN 'non_user' ELSE 'none' END AS cohort FROM latest),
llong AS (SELECT survey_code, cohort, var, value FROM (SELECT survey_code, cohort, A101, A202, A203_01, A203_02, A203_03, A203_04, A203_05, A203_06, A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A302_01, A302_02, A302_03, A302_04, A302_05, A302_06, A302_07, A302_08, A305_01, A305_02, A305_03, A305_04, A305_05, A305_06, A305_07, A305_08, A401, A402, A501_01, A501_02, A501_03, A501_04, A501_05, A501_06, A501_07, A601, A602 FROM lcoh)
          UNPIVOT INCLUDE NULLS (value FOR var IN (A101, A202, A203_01, A203_02, A203_03, A203_04, A203_05, A203_06, A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A302_01, A302_02, A302_03, A302_04, A302_05, A302_06, A302_07, A302_08, A305_01, A305_02, A305_03, A305_04, A305_05, A305_06, A305_07, A305_08, A401, A402, A501_01, A501_02, A501_03, A501_04, A501_05, A501_06, A501_07, A601, A602)))
, sq AS (SELECT var_name FROM vcat WHERE var_type IN ('NOMINAL', 'ORDINAL', 'DICHOTOMOUS') AND strpos(var_name, '_') = 0
         AND var_name IN (SELECT var FROM answer_cols)),
based AS (SELECT l.* FROM llong l JOIN sq ON sq.var_name = l.var WHERE l.var IN ('A101', 'A601', 'A602') OR l.cohort = 'user'),
dec AS (SELECT b.survey_code, b.var, coalesce(v.meaning, 'Missing') AS meaning
        FROM based b LEFT JOIN valcat v ON v.var_name = b.var AND v.code = coalesce(b.value, -9)),
lab AS (SELECT survey_code, var, (CASE WHEN strpos(meaning, ': ') > 0 THEN substr(meaning, strpos(meaning, ': ') + 2) ELSE meaning END) AS t FROM dec),
al AS (SELECT survey_code, var, coalesce((SELECT arg_max(short_label, line_no) FROM label_aliases la WHERE la.long_label = lab.t AND (la.scope = lab.var OR la.scope = split_part(lab.var, '_', 1) OR la.scope = '*')), lab.t) AS answer FROM lab),
fq AS (SELECT survey_code, var, answer, count(*) AS n FROM al GROUP BY ALL)
, fb AS (SELECT *, sum(n) OVER (PARTITION BY survey_code, var) AS base FROM fq)
SELECT survey_code, var, answer, CAST(n AS BIGINT) AS n, CAST(base AS BIGINT) AS base, (round_even(((CAST(n AS DOUBLE) / nullif(CAST(base AS DOUBLE), 0) * 100)) * 100, 0) / 100 + 0.0) AS pct,
       CAST(row_number() OVER (PARTITION BY survey_code, var ORDER BY n DESC, answer) AS INTEGER) AS position
FROM fb
