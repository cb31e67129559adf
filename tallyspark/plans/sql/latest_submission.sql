-- latest_submission: independent DuckDB statement of the result, ranking row by row.
, keyed AS (SELECT *, lower(trim(respondent_ref, ' ' || chr(9) || chr(10) || chr(13))) AS respondent_key FROM clean WHERE respondent_ref IS NOT NULL),
ranked AS (SELECT *, count(*) OVER (PARTITION BY survey_code, respondent_key) AS submissions,
           row_number() OVER (PARTITION BY survey_code, respondent_key ORDER BY submitted_at DESC NULLS LAST, export_file DESC, row_no DESC) AS rn_latest,
           row_number() OVER (PARTITION BY survey_code, respondent_key ORDER BY submitted_at ASC NULLS FIRST, export_file ASC, row_no ASC) AS rn_first
           FROM keyed),
latest AS (SELECT * EXCLUDE (rn_latest, rn_first) FROM ranked WHERE rn_latest = 1)
SELECT export_file, row_no, survey_code, respondent_ref, submitted_at, A101, A202, A203_01, A203_02, A203_03, A203_04, A203_05, A203_06, A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A302_01, A302_02, A302_03, A302_04, A302_05, A302_06, A302_07, A302_08, A305_01, A305_02, A305_03, A305_04, A305_05, A305_06, A305_07, A305_08, A401, A402, A501_01, A501_02, A501_03, A501_04, A501_05, A501_06, A501_07, A601, A602, A502, respondent_key, CAST(submissions AS BIGINT) AS submissions FROM latest
