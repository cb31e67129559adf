-- wave_summary: independent DuckDB statement of the result, ranking row by row.
, ex AS (SELECT survey_code, count(DISTINCT export_file) AS exports FROM export_rows GROUP BY ALL),
an AS (SELECT c.survey_code, count(*) AS answers, count(*) FILTER (WHERE A101 = 1) AS users, count(*) FILTER (WHERE A101 = 2) AS non_users,
       count(DISTINCT lower(trim(respondent_ref, ' ' || chr(9) || chr(10) || chr(13)))) AS respondents,
       count(*) FILTER (WHERE c.submitted_at < w.field_start OR c.submitted_at > w.field_end) AS late
       FROM clean c LEFT JOIN survey_waves w ON w.survey_code = c.survey_code GROUP BY ALL),
codes AS (SELECT survey_code FROM survey_waves UNION SELECT survey_code FROM an)
SELECT k.survey_code, w.title, w.field_start, w.field_end, CAST(coalesce(ex.exports, 0) AS BIGINT) AS exports,
       CAST(coalesce(an.answers, 0) AS BIGINT) AS answers, CAST(coalesce(an.users, 0) AS BIGINT) AS users,
       CAST(coalesce(an.non_users, 0) AS BIGINT) AS non_users, CAST(coalesce(an.respondents, 0) AS BIGINT) AS respondents,
       CAST(coalesce(an.late, 0) AS BIGINT) AS late
FROM codes k LEFT JOIN survey_waves w ON w.survey_code = k.survey_code LEFT JOIN an ON an.survey_code = k.survey_code
LEFT JOIN ex ON ex.survey_code = k.survey_code
