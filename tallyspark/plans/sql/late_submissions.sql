-- late_submissions: independent DuckDB statement of the result, ranking row by row.
, lf AS (SELECT c.export_file, c.row_no, c.survey_code, c.respondent_ref, c.submitted_at, w.field_start, w.field_end,
         CASE WHEN c.submitted_at < w.field_start THEN 'early' WHEN c.submitted_at > w.field_end THEN 'after' END AS side
         FROM clean c JOIN survey_waves w ON w.survey_code = c.survey_code WHERE c.submitted_at IS NOT NULL)
SELECT export_file, row_no, survey_code, respondent_ref, submitted_at, side,
       CAST(floor(CASE WHEN side = 'early' THEN epoch_us(field_start) - epoch_us(submitted_at) ELSE epoch_us(submitted_at) - epoch_us(field_end) END / 86400000000.0) AS BIGINT) AS days_outside
FROM lf WHERE side IS NOT NULL
