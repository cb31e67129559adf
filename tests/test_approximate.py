"""Sketch-based jobs against exact answers, within their stated error bands."""

from __future__ import annotations

from compare import duckdb_result
from tallyspark.plans import jobs
from tallyspark.plans.sql import statements

PREFIX = statements()["cohort_sizes"].split("\n, cz AS")[0]
EXACT_RESPONDENTS = PREFIX + """
SELECT survey_code, cohort, count(DISTINCT lower(trim(respondent_ref, ' ' || chr(9) || chr(10) || chr(13)))) AS exact
FROM coh WHERE respondent_ref IS NOT NULL GROUP BY ALL
"""
USER_VALUES = PREFIX + """
, v AS (SELECT survey_code, var, value FROM long WHERE cohort = 'user' AND value IS NOT NULL
        AND var IN ('A301_01','A301_02','A301_03','A301_04','A301_05','A301_06','A301_07','A301_08','A401'))
SELECT survey_code, var, list(value ORDER BY value) AS vals FROM v GROUP BY ALL
"""


def test_distinct_respondents_within_five_percent_and_exact_when_small(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = duckdb_result(folder, EXACT_RESPONDENTS)
    want = {(r.survey_code, r.cohort): r.exact for r in exact.itertuples()}
    got = {(r.survey_code, r.cohort): r.respondents for r in jobs.approx_respondent_counts(spark, folder).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_quartiles_are_observed_values_near_their_ranks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = duckdb_result(folder, USER_VALUES)
    values = {(r.survey_code, r.var): list(r.vals) for r in exact.itertuples()}
    rows = jobs.approx_item_quantiles(spark, folder).collect()
    assert {(r["survey_code"], r["var"]) for r in rows} == set(values)
    for r in rows:
        vals = values[(r["survey_code"], r["var"])]
        n = len(vals)
        assert r["n"] == n
        for q, p in ((r["q1"], 0.25), (r["q2"], 0.5), (r["q3"], 0.75)):
            assert q in vals
            lo, hi = vals.index(q), n - 1 - vals[::-1].index(q)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
