"""Weights, models and text figures against plain pandas on answers made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallyspark.operators import models, open_answers, respondents, weighting

ITEMS = ["A301_01", "A301_02", "A301_03"]
TICKS = ["A305_01", "A305_02"]


@pytest.fixture(scope="module")
def answers() -> pd.DataFrame:
    draw = np.random.default_rng(4)
    n = 400
    mood = draw.integers(1, 6, n)
    columns = {c: np.clip(mood + draw.integers(-1, 2, n), 1, 5).astype(float) for c in ITEMS}
    columns |= {c: draw.integers(1, 3, n).astype(float) for c in TICKS}
    frame = pd.DataFrame({
        "export_file": "f", "row_no": range(2, n + 2), "survey_code": draw.choice(["a", "b", "c"], n, p=[0.6, 0.3, 0.1]),
        "A101": 1.0, **columns, "A401": draw.integers(1, 6, n).astype(float),
        "A601": draw.integers(1, 4, n).astype(float), "A602": draw.integers(1, 3, n).astype(float),
    })
    frame.loc[:9, "A301_01"] = None
    frame.loc[5:14, "A601"] = None
    return frame


@pytest.fixture(scope="module")
def clean(spark, answers):
    return spark.createDataFrame(answers.astype(object).where(answers.notna(), None), ", ".join(
        f"{c} {'string' if c in ('export_file', 'survey_code') else 'int' if c == 'row_no' else 'double'}" for c in answers
    ))


def test_weights_meet_every_margin(clean, answers):
    found = weighting.answer_weights(clean, ["A601", "A602"]).toPandas()
    both = found.merge(answers.dropna(subset=["A601"]), on="row_no", suffixes=("", "_"))
    assert len(both) == answers["A601"].notna().sum() == len(found)
    assert np.allclose(both.groupby("survey_code")["weight"].sum(), len(both) / 3)
    for margin in ("A601", "A602"):
        assert np.allclose(both.groupby(margin)["weight"].sum(), both.groupby(margin).size())


def test_weighted_scores_equal_sums_over_answers(clean, answers):
    weights = weighting.answer_weights(clean, ["A601", "A602"]).toPandas()[["row_no", "weight"]]
    rows = answers.merge(weights, on="row_no").dropna(subset=["A301_01"])
    w, v = rows["weight"], rows["A301_01"]
    got = weighting.weighted_scores(clean, ITEMS, ["A601", "A602"]).where("item = 'A301_01'").first()
    top = w[v <= 2].sum() / w.sum()
    size = w.sum() ** 2 / (w**2).sum()
    expected = [len(rows), (w * v).sum() / w.sum(), 100 * top, size, 196 * math.sqrt(top * (1 - top) / size)]
    assert np.allclose(list(got)[1:], expected)


def test_logistic_fit_of_one_tick_gives_the_odds_of_the_table():
    x = np.array([[1, 0], [1, 0], [1, 1], [1, 1]], float)
    y, n = np.array([0, 1, 0, 1.0]), np.array([30, 10, 20, 40.0])
    estimate, error = models.logistic_fit(x, y, n)
    assert np.allclose(estimate, [math.log(10 / 30), math.log(40 / 20) - math.log(10 / 30)])
    assert np.allclose(error, [math.sqrt(1 / 30 + 1 / 10), math.sqrt(sum(1 / n))])


def test_logistic_fit_without_a_finite_maximum():
    x = np.array([[1, 0], [1, 0], [1, 1]], float)
    assert models.logistic_fit(x, np.array([0, 1, 1.0]), np.array([3, 4, 5.0])) is None
    assert models.logistic_fit(np.ones((2, 2)), np.array([0, 1.0]), np.array([3, 4.0])) is None
    assert models.logistic_fit(np.ones((1, 1)), np.array([1.0]), np.array([3.0])) is None


def test_reliability_against_pandas(clean, answers):
    got = models.scale_reliability(clean, ITEMS).toPandas().set_index(["survey_code", "item"])
    for wave, rows in answers.dropna(subset=ITEMS).groupby("survey_code"):
        items = rows[ITEMS]
        rest = items["A301_02"] + items["A301_03"]
        alpha = 3 / 2 * (1 - items.var().sum() / items.sum(axis=1).var())
        without = 2 * (1 - items[["A301_02", "A301_03"]].var().sum() / rest.var())
        assert np.allclose(got.loc[wave, "A301_01"].astype(float), [len(rows), alpha, without, items["A301_01"].corr(rest)])


def test_groups_are_numbered_by_size_and_nearest_to_their_centre(clean, answers):
    rows, groups = models.need_segments(clean, ITEMS, starts=2)
    found = rows.toPandas().merge(answers, on="row_no")
    sizes = found.groupby("group_no").size()
    assert len(found) == answers["A301_01"].notna().sum() and sizes.is_monotonic_decreasing and len(sizes) == 4
    assert sizes.tolist() == [r["size"] for r in groups.orderBy("group_no").collect()]
    centres = found.groupby("group_no")[ITEMS].mean().to_numpy()
    far = ((found[ITEMS].to_numpy()[:, None] - centres) ** 2).sum(axis=2)
    assert (far[np.arange(len(found)), found["group_no"] - 1] <= far.min(axis=1) + 1e-3).mean() > 0.99


def test_keywords_against_plain_counts(spark):
    texts = [("a", "Bot Bot langsam"), ("a", "BOT, straße"), ("a", "12 !"), ("b", "STRASSE gut"), ("b", None), ("b", "gut bot")]
    got = open_answers.keywords(spark.createDataFrame(texts, "survey_code string, A502 string"), "A502").toPandas()
    sets = [(w, set(re.findall(r"[^\W\d_]+", t.lower().replace("ß", "ss")))) for w, t in texts if t and re.search("[a-z]", t)]
    size, counts = Counter(w for w, _ in sets), Counter((w, x) for w, s in sets for x in s)
    expected = {}
    for (wave, word), a in counts.items():
        other = "ab".replace(wave, "")
        b, n1, n2 = counts[other, word], size[wave], size[other]
        if a / n1 > b / n2:
            share = (a + b) / (n1 + n2)
            expected[wave, word] = 2 * (a * math.log(a / n1 / share) + (b * math.log(b / n2 / share) if b else 0))
    assert {(r.survey_code, r.word): pytest.approx(r.score) for r in got.itertuples()} == expected
    assert got.sort_values(["survey_code", "rank"])["rank"].tolist() == [1, 2, 1]


def test_transitions(spark):
    latest = spark.createDataFrame(
        [("p", "w1", 1.0), ("p", "w2", None), ("p", "w3", 2.0), ("q", "w1", 1.0), ("q", "w2", 1.0), ("r", "w1", 5.0)],
        "respondent_key string, survey_code string, A401 double",
    )
    waves = spark.createDataFrame([("w1", 1), ("w2", 2), ("w3", 3)], "survey_code string, field_start int")
    got = respondents.transitions(latest, waves, "A401").orderBy("to_value").collect()
    assert [tuple(r) for r in got] == [(1.0, 1.0, 1, 2, 50.0), (1.0, 2.0, 1, 2, 50.0)]
