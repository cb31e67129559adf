"""Analyses of people and groups against plain pandas, on the given tables."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tallyspark.operators import imputation
from tallyspark.plans import jobs, year_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, jobs.clean_responses(spark, folder).toPandas(), pd.read_parquet(f"{folder}/survey_waves.parquet")


def _keyed(clean: pd.DataFrame) -> pd.DataFrame:
    return clean[clean.respondent_ref.notna()].assign(key=lambda f: f.respondent_ref.str.strip().str.lower())


def test_fieldwork_progress(spark, tables):
    folder, clean, waves = tables
    first = _keyed(clean).dropna(subset=["submitted_at"]).groupby(["survey_code", "key"]).submitted_at.min().dt.date.reset_index()
    want = {}
    for w in waves.itertuples():
        own = first[first.survey_code == w.survey_code].submitted_at
        for k, day in enumerate(pd.date_range(w.field_start.date(), w.field_end.date())):
            want[w.survey_code, day.date()] = (k + 1, int((own == day.date()).sum()), int((own <= day.date()).sum()))
    got = {(r[0], r[1]): tuple(r)[2:] for r in year_jobs.fieldwork_progress(spark, folder).collect()}
    assert got == want


def test_satisfaction_change(spark, tables):
    folder, clean, waves = tables
    users = clean[(clean.A101 == 1) & clean.A401.between(1, 5)].merge(waves[["survey_code", "field_start"]])
    for c in ("A601", "A602"):
        users[c] = users[c].where(users[c].between(1, 5)).fillna(0)
    order = users[["field_start", "survey_code"]].drop_duplicates().sort_values(["field_start", "survey_code"]).survey_code.tolist()
    got = {r["survey_code"]: r for r in year_jobs.satisfaction_change(spark, folder).collect()}
    assert sorted(got) == sorted(order[1:])
    for before, now in zip(order, order[1:]):
        a, b = users[users.survey_code == before], users[users.survey_code == now]
        m1, m2 = (f.groupby(["A601", "A602"]).A401.mean() for f in (a, b))
        s1, s2 = (f.groupby(["A601", "A602"]).size() / len(f) for f in (a, b))
        t = pd.DataFrame({"s1": s1, "s2": s2, "m1": m1, "m2": m2})
        t = t.assign(m1=t.m1.fillna(t.m2), m2=t.m2.fillna(t.m1)).fillna(0)
        want = [len(b), b.A401.mean(), a.A401.mean(), b.A401.mean() - a.A401.mean()]
        want += [((t.s2 - t.s1) * (t.m1 + t.m2) / 2).sum(), ((t.m2 - t.m1) * (t.s1 + t.s2) / 2).sum()]
        assert got[now]["previous_code"] == before
        assert np.allclose(list(got[now])[2:], want)
        assert got[now]["change"] == pytest.approx(got[now]["mix_effect"] + got[now]["opinion_effect"])


def test_anonymised_release(spark, tables):
    folder, clean, _ = tables
    rows = _keyed(clean).assign(t=lambda f: f.submitted_at.fillna(pd.Timestamp(0, tz=f.submitted_at.dt.tz)))
    rows = rows.sort_values(["t", "export_file", "row_no"]).groupby(["survey_code", "key"]).tail(1)
    numeric = [c for c in clean.columns if c.startswith("A") and c != "A502"]
    rows = rows[["survey_code", *numeric]].fillna(-1)
    cell = ["survey_code", "A601", "A602"]
    for gone in (["A602"], ["A601", "A602"], None):
        small = rows.groupby(cell).A101.transform("size") < 5
        rows = rows[~small] if gone is None else rows.assign(**{c: rows[c].mask(small, -1) for c in gone})
    got = year_jobs.anonymised_release(spark, folder).toPandas().fillna(-1)
    assert list(got.columns) == list(rows.columns)
    assert sorted(map(tuple, got.to_numpy().tolist())) == sorted(map(tuple, rows.to_numpy().tolist()))


def test_feature_reach(spark, tables):
    folder, clean, _ = tables
    items = [f"A302_0{k}" for k in range(1, 9)]
    want = {}
    for wave, own in clean[clean.A101 == 1].groupby("survey_code"):
        ticks = own[items] == 2
        for size in range(1, 9):
            reached = {", ".join(c): int(ticks[list(c)].any(axis=1).sum()) for c in combinations(items, size)}
            best = min(reached, key=lambda c: (-reached[c], c))
            want[wave, size] = (best, reached[best], len(own), reached[best] / len(own) * 100)
    rows = year_jobs.feature_reach(spark, folder).collect()
    assert {(r["survey_code"], r["size"]): (r["items"], r["reached"], r["base"], r["pct"]) for r in rows} == want
    assert all(len(r["features"].split("; ")) == r["size"] for r in rows)


def test_dissatisfied_groups(spark, tables):
    folder, clean, _ = tables
    users = clean[(clean.A101 == 1) & clean.A401.between(1, 5)]
    bad, total = users.A401 >= 4, len(users)
    traits = {f"{c}={v}": users[c] == v for c in ("A202", "A601", "A602") for v in range(1, 6)} | {f"A203_0{k}=2": users[f"A203_0{k}"] == 2 for k in range(1, 7)}
    scores = {}
    for size in (1, 2, 3):
        for names in combinations(sorted(traits), size):
            if len({n.split("=")[0] for n in names}) == size:
                own = np.logical_and.reduce([traits[n] for n in names])
                n = int(own.sum())
                if n * 100 >= total and n < total:
                    p, q, r = bad[own].mean(), bad[~own].mean(), bad.mean()
                    scores[names] = ((p - q) / (r * (1 - r) * (1 / n + 1 / (total - n))) ** 0.5, n)
    good = {
        names: (score, n) for names, (score, n) in scores.items()
        if score > 0 and all(score > scores[part][0] + 1e-12 for k in range(1, len(names)) for part in combinations(names, k) if part in scores)
    }
    want = sorted(((-round(score, 9), ", ".join(names), n) for names, (score, n) in good.items()))[:20]
    got = [(-round(r["score"], 9), r["traits"], r["n"]) for r in sorted(year_jobs.dissatisfied_groups(spark, folder).collect(), key=lambda r: r["rank"])]
    assert got == want


def test_filled_ratings_keep_valid_ones_and_are_most_likely(spark, tables):
    folder, clean, _ = tables
    items = [f"A301_0{k}" for k in range(1, 9)]
    users = clean[clean.A101 == 1]
    x = users[items].where((users[items] >= 1) & (users[items] <= 5))
    x = x[x.notna().any(axis=1)]
    got = year_jobs.filled_ratings(spark, folder).toPandas().set_index(["export_file", "row_no"])
    known = x.set_index(pd.MultiIndex.from_frame(users.loc[x.index, ["export_file", "row_no"]]))
    got = got.loc[known.index]
    assert (got[items].to_numpy()[known.notna()] == known.to_numpy()[known.notna()]).all()
    assert (got["filled"].to_numpy() == known.isna().sum(axis=1)).all()
    # Plain expectation-maximisation, row by row.
    v, miss = known.to_numpy(), known.isna().to_numpy()
    mean, cov = np.nanmean(v, axis=0), np.diag(np.nanvar(v, axis=0))
    for _ in range(200):
        full, left = np.where(miss, 0, v), np.zeros_like(cov)
        for k in range(len(v)):
            m = miss[k]
            if m.any():
                slope = cov[np.ix_(m, ~m)] @ np.linalg.inv(cov[np.ix_(~m, ~m)])
                full[k, m] = mean[m] + slope @ (v[k, ~m] - mean[~m])
                left[np.ix_(m, m)] += cov[np.ix_(m, m)] - slope @ cov[np.ix_(~m, m)]
        mean, cov = full.mean(axis=0), np.cov(full.T, bias=True) + left / len(v)
    assert np.allclose(got[items].to_numpy(), full, rtol=1e-3)


def test_estimate_of_complete_ratings_is_their_mean_and_covariance():
    x = np.random.default_rng(1).normal(size=(50, 3))
    mean, cov = imputation.estimate([(np.ones(3, bool), 50, x.sum(axis=0), x.T @ x)], 3)
    assert np.allclose(mean, x.mean(axis=0)) and np.allclose(cov, np.cov(x.T, bias=True))
