-- segment_levels: independent DuckDB statement of the result, ranking row by row.
, us AS (SELECT * FROM (SELECT survey_code, export_file, row_no, A601, A602, A202 FROM coh WHERE cohort = 'user')
         UNPIVOT INCLUDE NULLS (level FOR segment IN (A601, A602, A202))),
lv AS (SELECT survey_code, segment, level, count(*) AS n, min((export_file, row_no)) AS first_seen FROM us GROUP BY ALL)
SELECT survey_code, segment, level, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY survey_code, segment ORDER BY first_seen) AS INTEGER) AS "order",
       CAST(count(*) OVER (PARTITION BY survey_code, segment) AS INTEGER) AS levels FROM lv
