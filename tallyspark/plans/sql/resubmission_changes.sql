-- resubmission_changes: independent DuckDB statement of the result, ranking row by row.
, keyed AS (SELECT *, lower(trim(respondent_ref, ' ' || chr(9) || chr(10) || chr(13))) AS respondent_key FROM clean WHERE respondent_ref IS NOT NULL),
ranked AS (SELECT *, count(*) OVER (PARTITION BY survey_code, respondent_key) AS submissions,
           row_number() OVER (PARTITION BY survey_code, respondent_key ORDER BY submitted_at DESC NULLS LAST, export_file DESC, row_no DESC) AS rn_latest,
           row_number() OVER (PARTITION BY survey_code, respondent_key ORDER BY submitted_at ASC NULLS FIRST, export_file ASC, row_no ASC) AS rn_first
           FROM keyed),
latest AS (SELECT * EXCLUDE (rn_latest, rn_first) FROM ranked WHERE rn_latest = 1)
, fl AS (SELECT f.survey_code, f.respondent_key, f.submissions, CAST(f.A101 IS DISTINCT FROM l.A101 AS BIGINT) + CAST(f.A202 IS DISTINCT FROM l.A202 AS BIGINT) + CAST(f.A203_01 IS DISTINCT FROM l.A203_01 AS BIGINT) + CAST(f.A203_02 IS DISTINCT FROM l.A203_02 AS BIGINT) + CAST(f.A203_03 IS DISTINCT FROM l.A203_03 AS BIGINT) + CAST(f.A203_04 IS DISTINCT FROM l.A203_04 AS BIGINT) + CAST(f.A203_05 IS DISTINCT FROM l.A203_05 AS BIGINT) + CAST(f.A203_06 IS DISTINCT FROM l.A203_06 AS BIGINT) + CAST(f.A301_01 IS DISTINCT FROM l.A301_01 AS BIGINT) + CAST(f.A301_02 IS DISTINCT FROM l.A301_02 AS BIGINT) + CAST(f.A301_03 IS DISTINCT FROM l.A301_03 AS BIGINT) + CAST(f.A301_04 IS DISTINCT FROM l.A301_04 AS BIGINT) + CAST(f.A301_05 IS DISTINCT FROM l.A301_05 AS BIGINT) + CAST(f.A301_06 IS DISTINCT FROM l.A301_06 AS BIGINT) + CAST(f.A301_07 IS DISTINCT FROM l.A301_07 AS BIGINT) + CAST(f.A301_08 IS DISTINCT FROM l.A301_08 AS BIGINT) + CAST(f.A302_01 IS DISTINCT FROM l.A302_01 AS BIGINT) + CAST(f.A302_02 IS DISTINCT FROM l.A302_02 AS BIGINT) + CAST(f.A302_03 IS DISTINCT FROM l.A302_03 AS BIGINT) + CAST(f.A302_04 IS DISTINCT FROM l.A302_04 AS BIGINT) + CAST(f.A302_05 IS DISTINCT FROM l.A302_05 AS BIGINT) + CAST(f.A302_06 IS DISTINCT FROM l.A302_06 AS BIGINT) + CAST(f.A302_07 IS DISTINCT FROM l.A302_07 AS BIGINT) + CAST(f.A302_08 IS DISTINCT FROM l.A302_08 AS BIGINT) + CAST(f.A305_01 IS DISTINCT FROM l.A305_01 AS BIGINT) + CAST(f.A305_02 IS DISTINCT FROM l.A305_02 AS BIGINT) + CAST(f.A305_03 IS DISTINCT FROM l.A305_03 AS BIGINT) + CAST(f.A305_04 IS DISTINCT FROM l.A305_04 AS BIGINT) + CAST(f.A305_05 IS DISTINCT FROM l.A305_05 AS BIGINT) + CAST(f.A305_06 IS DISTINCT FROM l.A305_06 AS BIGINT) + CAST(f.A305_07 IS DISTINCT FROM l.A305_07 AS BIGINT) + CAST(f.A305_08 IS DISTINCT FROM l.A305_08 AS BIGINT) + CAST(f.A401 IS DISTINCT FROM l.A401 AS BIGINT) + CAST(f.A402 IS DISTINCT FROM l.A402 AS BIGINT) + CAST(f.A501_01 IS DISTINCT FROM l.A501_01 AS BIGINT) + CAST(f.A501_02 IS DISTINCT FROM l.A501_02 AS BIGINT) + CAST(f.A501_03 IS DISTINCT FROM l.A501_03 AS BIGINT) + CAST(f.A501_04 IS DISTINCT FROM l.A501_04 AS BIGINT) + CAST(f.A501_05 IS DISTINCT FROM l.A501_05 AS BIGINT) + CAST(f.A501_06 IS DISTINCT FROM l.A501_06 AS BIGINT) + CAST(f.A501_07 IS DISTINCT FROM l.A501_07 AS BIGINT) + CAST(f.A601 IS DISTINCT FROM l.A601 AS BIGINT) + CAST(f.A602 IS DISTINCT FROM l.A602 AS BIGINT) AS changed
         FROM ranked f JOIN ranked l ON l.survey_code = f.survey_code AND l.respondent_key = f.respondent_key AND l.rn_latest = 1
         WHERE f.rn_first = 1 AND f.submissions >= 2)
SELECT survey_code, respondent_key, CAST(submissions AS BIGINT) AS submissions, CAST(changed AS BIGINT) AS changed FROM fl
