-- effect_matrix: independent DuckDB statement of the result, ranking row by row.
, us AS (SELECT * FROM (SELECT survey_code, A601, A602, A202, A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08, A305_01, A305_02, A305_03, A305_04, A305_05, A305_06, A305_07, A305_08 FROM coh WHERE cohort = 'user')
         UNPIVOT INCLUDE NULLS (level FOR segment IN (A601, A602, A202))),
kall AS (SELECT survey_code, segment, CAST(count(DISTINCT level) + max(CASE WHEN level IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS k_all, min(level) AS level_1
         FROM us GROUP BY ALL),
it AS (SELECT survey_code, segment, level, item, value FROM us UNPIVOT (value FOR item IN (A301_01, A301_02, A301_03, A301_04, A301_05, A301_06, A301_07, A301_08))),
rk AS (SELECT *, (rank() OVER (PARTITION BY survey_code, segment, item ORDER BY value) + CAST(count(*) OVER (PARTITION BY survey_code, segment, item, value) - 1 AS DOUBLE) / 2) AS r FROM it),
tot AS (SELECT survey_code, segment, item, CAST(count(*) AS DOUBLE) AS nn FROM rk GROUP BY ALL),
ties AS (SELECT survey_code, segment, item, sum(t * t * t - t) AS ties FROM (SELECT survey_code, segment, item, value, CAST(count(*) AS DOUBLE) AS t FROM rk GROUP BY ALL) GROUP BY ALL),
g AS (SELECT survey_code, segment, item, level, CAST(count(*) AS DOUBLE) AS n_g, sum(r) AS r_g FROM rk GROUP BY ALL),
kw0 AS (SELECT g.survey_code, g.segment, g.item, CAST(count(*) AS INTEGER) AS k, any_value(tot.nn) AS nn, any_value(ties.ties) AS ties,
        sum(g.n_g * (g.r_g / g.n_g - (tot.nn + 1) / 2) * (g.r_g / g.n_g - (tot.nn + 1) / 2)) AS ss
        FROM g JOIN tot ON tot.survey_code = g.survey_code AND tot.segment = g.segment AND tot.item = g.item JOIN ties ON ties.survey_code = g.survey_code AND ties.segment = g.segment AND ties.item = g.item GROUP BY ALL),
kw1 AS (SELECT kw0.*, CASE WHEN 1 - ties / (nn * nn * nn - nn) <> 0 THEN 12 / (nn * (nn + 1)) * ss / (1 - ties / (nn * nn * nn - nn)) END AS h
        FROM kw0 JOIN kall ON kall.survey_code = kw0.survey_code AND kall.segment = kw0.segment WHERE kall.k_all <> 2 AND kw0.k >= 2),
kw AS (SELECT survey_code, segment, item, k, CAST(nn AS BIGINT) AS n, h, (CASE WHEN (h / 2) IS NULL OR ((k - 1) / 2.0) IS NULL THEN NULL WHEN (h / 2) <= 0 THEN 1.0 WHEN (h / 2) > 400 THEN 0.0 ELSE greatest(0.0, 1 - (SELECT sum(exp((((k - 1) / 2.0) + j) * ln(h / 2) - (h / 2) - lgamma(((k - 1) / 2.0) + j + 1))) FROM range(500) r(j))) END) AS p_value,
       CASE WHEN nn > k THEN (h - k + 1) / (nn - k) END AS eta2 FROM kw1),
mw0 AS (SELECT g.survey_code, g.segment, g.item, any_value(kall.level_1) AS level_1, any_value(tot.nn) AS nn, any_value(ties.ties) AS ties,
        sum(CASE WHEN g.level IS NOT DISTINCT FROM kall.level_1 THEN g.n_g END) AS n1,
        sum(CASE WHEN g.level IS DISTINCT FROM kall.level_1 THEN g.n_g END) AS n2,
        sum(CASE WHEN g.level IS NOT DISTINCT FROM kall.level_1 THEN g.r_g END) AS r1
        FROM g JOIN kall ON kall.survey_code = g.survey_code AND kall.segment = g.segment JOIN tot ON tot.survey_code = g.survey_code AND tot.segment = g.segment AND tot.item = g.item JOIN ties ON ties.survey_code = g.survey_code AND ties.segment = g.segment AND ties.item = g.item
        WHERE kall.k_all = 2 GROUP BY ALL),
mw1 AS (SELECT *, r1 - n1 * (n1 + 1) / 2 AS u, abs(r1 - n1 * (n1 + 1) / 2 - n1 * n2 / 2) AS d,
        n1 * n2 / 12 * (nn + 1 - ties / (nn * (nn - 1))) AS var FROM mw0 WHERE n1 > 0 AND n2 > 0),
mw AS (SELECT survey_code, segment, item, level_1, CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, u,
       CASE WHEN d <= 0.5 THEN 1.0 WHEN var > 0 THEN (CASE WHEN (((d - 0.5) / sqrt(var)) * ((d - 0.5) / sqrt(var)) / 2) IS NULL OR (0.5) IS NULL THEN NULL WHEN (((d - 0.5) / sqrt(var)) * ((d - 0.5) / sqrt(var)) / 2) <= 0 THEN 1.0 WHEN (((d - 0.5) / sqrt(var)) * ((d - 0.5) / sqrt(var)) / 2) > 400 THEN 0.0 ELSE greatest(0.0, 1 - (SELECT sum(exp(((0.5) + j) * ln(((d - 0.5) / sqrt(var)) * ((d - 0.5) / sqrt(var)) / 2) - (((d - 0.5) / sqrt(var)) * ((d - 0.5) / sqrt(var)) / 2) - lgamma((0.5) + j + 1))) FROM range(500) r(j))) END) END AS p_value,
       d / sqrt(n1 * n2 * (nn + 1) / 12) / sqrt(nn) AS effect_r FROM mw1),
ti AS (SELECT survey_code, segment, level, item, value FROM us UNPIVOT INCLUDE NULLS (value FOR item IN (A305_01, A305_02, A305_03, A305_04, A305_05, A305_06, A305_07, A305_08))),
ct AS (SELECT survey_code, segment, level, item, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE value = 2) AS BIGINT) AS ticked FROM ti GROUP BY ALL),
ctt AS (SELECT survey_code, segment, item, CAST(count(*) AS INTEGER) AS levels, CAST(sum(n) AS DOUBLE) AS nn, CAST(sum(ticked) AS DOUBLE) AS yy FROM ct GROUP BY ALL),
chi0 AS (SELECT ctt.survey_code, ctt.segment, ctt.item, any_value(ctt.levels) AS levels, any_value(ctt.nn) AS nn, any_value(ctt.yy) AS yy,
         sum((ct.ticked - ct.n * ctt.yy / ctt.nn) * (ct.ticked - ct.n * ctt.yy / ctt.nn) / (ct.n * ctt.yy / ctt.nn * (1 - ctt.yy / ctt.nn))) AS chi2
         FROM ctt JOIN ct ON ct.survey_code = ctt.survey_code AND ct.segment = ctt.segment AND ct.item = ctt.item WHERE ctt.levels >= 2 AND ctt.yy > 0 AND ctt.yy < ctt.nn GROUP BY ALL),
chi AS (SELECT survey_code, segment, item, levels, CAST(nn AS BIGINT) AS n, CAST(yy AS BIGINT) AS ticked, chi2,
        (CASE WHEN (chi2 / 2) IS NULL OR ((levels - 1) / 2.0) IS NULL THEN NULL WHEN (chi2 / 2) <= 0 THEN 1.0 WHEN (chi2 / 2) > 400 THEN 0.0 ELSE greatest(0.0, 1 - (SELECT sum(exp((((levels - 1) / 2.0) + j) * ln(chi2 / 2) - (chi2 / 2) - lgamma(((levels - 1) / 2.0) + j + 1))) FROM range(500) r(j))) END) AS p_value, sqrt(chi2 / nn / least(levels - 1, 1)) AS cramers_v FROM chi0),
st AS (SELECT survey_code, segment, item, 'mann_whitney' AS test, (round_even((u) * 100, 0) / 100 + 0.0) AS stat, (round_even((p_value) * 1000, 0) / 1000 + 0.0) AS p_value, (round_even((effect_r) * 1000, 0) / 1000 + 0.0) AS effect_r,
       CAST(NULL AS DOUBLE) AS effect_eta2, CAST(NULL AS DOUBLE) AS cramers_v FROM mw
       UNION ALL SELECT survey_code, segment, item, 'kruskal_wallis', (round_even((h) * 100, 0) / 100 + 0.0), (round_even((p_value) * 1000, 0) / 1000 + 0.0), NULL, (round_even((eta2) * 1000, 0) / 1000 + 0.0), NULL FROM kw
       UNION ALL SELECT survey_code, segment, item, 'chi_square', (round_even((chi2) * 100, 0) / 100 + 0.0), (round_even((p_value) * 1000, 0) / 1000 + 0.0), NULL, NULL, (round_even((cramers_v) * 1000, 0) / 1000 + 0.0) FROM chi)
, gi AS (SELECT DISTINCT survey_code, item FROM st), gs AS (SELECT DISTINCT survey_code, segment FROM st),
grid AS (SELECT gi.survey_code, gi.item, gs.segment FROM gi JOIN gs ON gs.survey_code = gi.survey_code)
SELECT g.survey_code, g.item, g.segment, coalesce(st.effect_r, st.effect_eta2, st.cramers_v, 0.0) AS effect
FROM grid g LEFT JOIN st ON st.survey_code = g.survey_code AND st.item = g.item AND st.segment = g.segment
