-- late_share_by_wave: independent DuckDB statement of the result, ranking row by row.
, a AS (SELECT c.survey_code, CAST(date_trunc('month', timezone('UTC', f.exported_at)) AS DATE) AS month,
        coalesce(c.submitted_at < w.field_start OR c.submitted_at > w.field_end, false) AS late
        FROM clean c JOIN export_files f ON f.export_file = c.export_file LEFT JOIN survey_waves w ON w.survey_code = c.survey_code)
SELECT survey_code, month, CAST(count(*) AS BIGINT) AS answers, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late,
       (round_even(((CAST(count(*) FILTER (WHERE late) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) * 100)) * 100, 0) / 100 + 0.0) AS pct FROM a GROUP BY ALL
