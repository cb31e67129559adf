-- segment_matrix: independent DuckDB statement of the result, ranking row by row.
, us AS (SELECT * FROM (SELECT survey_code, export_file, row_no, A601, A602, A202, A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A305_01, A305_02, A305_03, A305_04, A305_05, A305_06, A305_07, A305_08 FROM coh WHERE cohort = 'user')
         UNPIVOT INCLUDE NULLS (lv FOR segment IN (A601, A602, A202))),
ul AS (SELECT us.*, CASE WHEN us.lv IS NULL THEN NULL ELSE coalesce(v.meaning, (CASE WHEN us.lv = floor(us.lv) THEN CAST(CAST(us.lv AS BIGINT) AS VARCHAR) ELSE CAST(us.lv AS VARCHAR) END)) END AS level
       FROM us LEFT JOIN valcat v ON v.var_name = us.segment AND v.code = us.lv),
si AS (SELECT survey_code, segment, level, item, value FROM ul UNPIVOT INCLUDE NULLS (value FOR item IN (A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A305_01, A305_02, A305_03, A305_04, A305_05, A305_06, A305_07, A305_08))),
sg AS (SELECT survey_code, segment, level, item, count(*) AS users, count(value) AS answered,
       count(*) FILTER (WHERE value IN (1, 2)) AS top, count(*) FILTER (WHERE value = 2) AS ticked FROM si GROUP BY ALL),
tbs AS (SELECT survey_code, segment, level, item, CAST(top AS BIGINT) AS n, CAST(answered AS BIGINT) AS base,
        coalesce((round_even(((CAST(top AS DOUBLE) / nullif(CAST(answered AS DOUBLE), 0) * 100)) * 100, 0) / 100 + 0.0), 0.0) AS pct FROM sg WHERE item LIKE 'A301%'),
srs AS (SELECT survey_code, segment, level, item, CAST(ticked AS BIGINT) AS n, CAST(users AS BIGINT) AS base,
        (round_even(((CAST(ticked AS DOUBLE) / nullif(CAST(users AS DOUBLE), 0) * 100)) * 100, 0) / 100 + 0.0) AS pct FROM sg WHERE item LIKE 'A305%'),
prof0 AS (SELECT t.survey_code, t.segment, t.level, 'top_box' AS metric, d.display AS feature, t.pct AS top_box_pct, CAST(NULL AS DOUBLE) AS fulfilled_pct
          FROM tbs t JOIN display d ON d.var = t.item
          UNION ALL
          SELECT s.survey_code, s.segment, s.level, 'fulfilled', d.display, NULL, s.pct FROM srs s JOIN display d ON d.var = s.item),
prof AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY survey_code, segment ORDER BY level NULLS LAST) AS INTEGER) AS position FROM prof0)
, cells AS (SELECT survey_code, segment, metric, feature, level, CASE WHEN metric = 'top_box' THEN top_box_pct ELSE fulfilled_pct END AS value
            FROM prof WHERE level IS NOT NULL),
obs AS (SELECT DISTINCT survey_code, segment, level FROM cells),
segs AS (SELECT DISTINCT survey_code, segment FROM prof),
listed AS (SELECT s.survey_code, s.segment, c.category AS level, c.position AS lp FROM segs s JOIN category_order c ON c.var_name = s.segment),
levels AS (SELECT coalesce(o.survey_code, l.survey_code) AS survey_code, coalesce(o.segment, l.segment) AS segment,
           coalesce(o.level, l.level) AS level, o.level IS NOT NULL AS observed, l.lp
           FROM obs o FULL JOIN listed l ON l.survey_code = o.survey_code AND l.segment = o.segment AND l.level = o.level),
lpos AS (SELECT *, CAST(coalesce(lp, coalesce(max(lp) OVER (PARTITION BY survey_code, segment), 0)
            + row_number() OVER (PARTITION BY survey_code, segment, lp IS NULL ORDER BY level)) AS INTEGER) AS position FROM levels),
feats AS (SELECT DISTINCT survey_code, segment, metric, feature FROM prof)
SELECT f.survey_code, f.segment, f.metric, f.feature, p.level,
       coalesce(c.value, CASE WHEN p.observed THEN 0.0 END) AS value, p.position
FROM feats f JOIN lpos p ON p.survey_code = f.survey_code AND p.segment = f.segment
LEFT JOIN cells c ON c.survey_code = f.survey_code AND c.segment = f.segment AND c.metric = f.metric AND c.feature = f.feature AND c.level = p.level
