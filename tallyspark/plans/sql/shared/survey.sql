-- Typed answers, long form, codebook catalogues and display names; every statement of a result goes on from here.
WITH
rows_1 AS (SELECT DISTINCT * FROM export_rows WHERE row_no > 1),
clean AS (
  SELECT export_file, row_no, survey_code, respondent_ref, submitted_at,
    CASE WHEN regexp_full_match(trim(A101, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A101, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A101,
    CASE WHEN regexp_full_match(trim(A202, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A202, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A202,
    CASE WHEN regexp_full_match(trim(A203_01, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A203_01, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A203_01,
    CASE WHEN regexp_full_match(trim(A203_02, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A203_02, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A203_02,
    CASE WHEN regexp_full_match(trim(A203_03, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A203_03, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A203_03,
    CASE WHEN regexp_full_match(trim(A203_04, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A203_04, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A203_04,
    CASE WHEN regexp_full_match(trim(A203_05, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A203_05, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A203_05,
    CASE WHEN regexp_full_match(trim(A203_06, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A203_06, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A203_06,
    CASE WHEN regexp_full_match(trim(A301_01, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A301_01, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A301_01,
    CASE WHEN regexp_full_match(trim(A301_02, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A301_02, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A301_02,
    CASE WHEN regexp_full_match(trim(A301_03, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A301_03, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A301_03,
    CASE WHEN regexp_full_match(trim(A301_04, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A301_04, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A301_04,
    CASE WHEN regexp_full_match(trim(A301_05, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A301_05, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A301_05,
    CASE WHEN regexp_full_match(trim(A301_06, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A301_06, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A301_06,
    CASE WHEN regexp_full_match(trim(A301_07, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A301_07, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A301_07,
    CASE WHEN regexp_full_match(trim(A301_08, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A301_08, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A301_08,
    CASE WHEN regexp_full_match(trim(A302_01, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A302_01, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A302_01,
    CASE WHEN regexp_full_match(trim(A302_02, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A302_02, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A302_02,
    CASE WHEN regexp_full_match(trim(A302_03, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A302_03, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A302_03,
    CASE WHEN regexp_full_match(trim(A302_04, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A302_04, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A302_04,
    CASE WHEN regexp_full_match(trim(A302_05, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A302_05, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A302_05,
    CASE WHEN regexp_full_match(trim(A302_06, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A302_06, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A302_06,
    CASE WHEN regexp_full_match(trim(A302_07, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A302_07, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A302_07,
    CASE WHEN regexp_full_match(trim(A302_08, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A302_08, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A302_08,
    CASE WHEN regexp_full_match(trim(A305_01, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A305_01, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A305_01,
    CASE WHEN regexp_full_match(trim(A305_02, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A305_02, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A305_02,
    CASE WHEN regexp_full_match(trim(A305_03, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A305_03, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A305_03,
    CASE WHEN regexp_full_match(trim(A305_04, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A305_04, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A305_04,
    CASE WHEN regexp_full_match(trim(A305_05, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A305_05, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A305_05,
    CASE WHEN regexp_full_match(trim(A305_06, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A305_06, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A305_06,
    CASE WHEN regexp_full_match(trim(A305_07, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A305_07, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A305_07,
    CASE WHEN regexp_full_match(trim(A305_08, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A305_08, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A305_08,
    CASE WHEN regexp_full_match(trim(A401, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A401, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A401,
    CASE WHEN regexp_full_match(trim(A402, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A402, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A402,
    CASE WHEN regexp_full_match(trim(A501_01, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A501_01, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A501_01,
    CASE WHEN regexp_full_match(trim(A501_02, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A501_02, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A501_02,
    CASE WHEN regexp_full_match(trim(A501_03, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A501_03, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A501_03,
    CASE WHEN regexp_full_match(trim(A501_04, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A501_04, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A501_04,
    CASE WHEN regexp_full_match(trim(A501_05, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A501_05, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A501_05,
    CASE WHEN regexp_full_match(trim(A501_06, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A501_06, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A501_06,
    CASE WHEN regexp_full_match(trim(A501_07, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A501_07, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A501_07,
    CASE WHEN regexp_full_match(trim(A601, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A601, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A601,
    CASE WHEN regexp_full_match(trim(A602, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(A602, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS A602,
    A502
  FROM rows_1
),
coh AS (
  SELECT *, CASE WHEN A101 = 1 THEN 'user' WHEN A101 = 2 THEN 'non_user' ELSE 'none' END AS cohort FROM clean
),
long AS (
  SELECT export_file, row_no, survey_code, cohort, var, value
  FROM (SELECT export_file, row_no, survey_code, cohort, A101, A202, A203_01, A203_02, A203_03, A203_04, A203_05, A203_06, A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A302_01, A302_02, A302_03, A302_04, A302_05, A302_06, A302_07, A302_08, A305_01, A305_02, A305_03, A305_04, A305_05, A305_06, A305_07, A305_08, A401, A402, A501_01, A501_02, A501_03, A501_04, A501_05, A501_06, A501_07, A601, A602 FROM coh)
  UNPIVOT INCLUDE NULLS (value FOR var IN (A101, A202, A203_01, A203_02, A203_03, A203_04, A203_05, A203_06, A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A302_01, A302_02, A302_03, A302_04, A302_05, A302_06, A302_07, A302_08, A305_01, A305_02, A305_03, A305_04, A305_05, A305_06, A305_07, A305_08, A401, A402, A501_01, A501_02, A501_03, A501_04, A501_05, A501_06, A501_07, A601, A602))
),
vcat AS (
  SELECT var_name, arg_max(label, line_no) AS label, arg_max(var_type, line_no) AS var_type,
         CAST(row_number() OVER (ORDER BY min(line_no), var_name) AS INTEGER) AS position
  FROM var_codebook GROUP BY var_name
),
valcat AS (
  SELECT var_name, code, arg_max(meaning, line_no) AS meaning FROM (
    SELECT var_name, meaning, line_no, CASE WHEN regexp_full_match(trim(response_code, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(response_code, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS code FROM value_codebook)
  WHERE code IS NOT NULL GROUP BY var_name, code
),
answer_cols AS (SELECT * FROM (VALUES ('A101', 1), ('A202', 2), ('A203_01', 3), ('A203_02', 4), ('A203_03', 5), ('A203_04', 6), ('A203_05', 7), ('A203_06', 8), ('A301_01', 9), ('A301_02', 10), ('A301_03', 11), ('A301_04', 12), ('A301_05', 13), ('A301_06', 14), ('A301_07', 15), ('A301_08', 16), ('A302_01', 17), ('A302_02', 18), ('A302_03', 19), ('A302_04', 20), ('A302_05', 21), ('A302_06', 22), ('A302_07', 23), ('A302_08', 24), ('A305_01', 25), ('A305_02', 26), ('A305_03', 27), ('A305_04', 28), ('A305_05', 29), ('A305_06', 30), ('A305_07', 31), ('A305_08', 32), ('A401', 33), ('A402', 34), ('A501_01', 35), ('A501_02', 36), ('A501_03', 37), ('A501_04', 38), ('A501_05', 39), ('A501_06', 40), ('A501_07', 41), ('A601', 42), ('A602', 43)) t(var, column_no)),
names AS (
  SELECT a.var, a.column_no, coalesce(v.label, a.var) AS label,
         CASE WHEN strpos(coalesce(v.label, a.var), ': ') > 0
              THEN substr(coalesce(v.label, a.var), strpos(coalesce(v.label, a.var), ': ') + 2)
              ELSE coalesce(v.label, a.var) END AS stripped,
         v.position
  FROM answer_cols a LEFT JOIN vcat v ON v.var_name = a.var
),
display AS (
  SELECT n.*, coalesce((SELECT arg_max(short_label, line_no) FROM label_aliases l
                        WHERE l.long_label = n.stripped
                          AND (l.scope = n.var OR l.scope = split_part(n.var, '_', 1) OR l.scope = '*')), n.stripped) AS display
  FROM names n
)
