"""Suspicious interviews, risk of turning away and coding of open answers, on given tables and small made-up ones."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import models, open_answers
from tallyspark.plans import jobs, year_jobs

ITEMS = [f"A301_0{k}" for k in range(1, 9)]


def _signs(clean: pd.DataFrame, compared: list[str]) -> dict:
    """The three signs of each user's interview, every pair of a wave compared."""
    want = {}
    for _, own in clean[clean.A101 == 1].groupby("survey_code"):
        x = own[ITEMS].to_numpy(float)
        full = ((x >= 1) & (x <= 5)).all(axis=1)
        cov = np.cov(x[full].T) if full.sum() > 1 else np.zeros((8, 8))
        solvable = np.linalg.matrix_rank(cov) == 8
        off = x - x[full].mean(axis=0) if full.any() else x
        answers = own[compared].fillna(-99).to_numpy()
        person = own.respondent_ref.str.strip().str.lower().fillna(pd.Series(own.index.map(lambda k: f"row {k}"), own.index)).to_numpy()
        for k, row in enumerate(own.itertuples()):
            distance = off[k] @ np.linalg.inv(cov) @ off[k] if full[k] and solvable else None
            near = ((answers != answers[k]).sum(axis=1) <= 3) & (person != person[k])
            want[row.export_file, row.row_no] = (bool(full[k] and len(set(x[k])) == 1), distance, int(near.sum()))
    return want


def _check(got: list, want: dict) -> None:
    assert len(got) == len(want)
    for r in got:
        same, distance, near = want[r["export_file"], r["row_no"]]
        assert (r["same_rating"], r["near_copies"]) == (same, near)
        assert r["distance"] == (None if distance is None else pytest.approx(distance))


def test_suspicious_interviews_of_given_tables(spark, small):
    clean = jobs.clean_responses(spark, small).toPandas()
    compared = [c for c in clean.columns if c[:4] in ("A202", "A203", "A301", "A302", "A305", "A401", "A402", "A601", "A602")]
    assert len(compared) == 35
    _check(year_jobs.suspicious_interviews(spark, small).collect(), _signs(clean, compared))


def _sent_whole(df) -> list[str]:
    """Joins by interview, person or pattern for which one side goes whole to every worker."""
    joins = re.findall(r"BroadcastHashJoin \[[^\]]*\]", df._jdf.queryExecution().executedPlan().toString())
    return [join for join in joins if re.search("row_no|person|pattern", join)]


def test_patterns_of_answers_are_not_sent_whole(spark, small):
    assert not _sent_whole(year_jobs.suspicious_interviews(spark, small))


def test_open_answers_are_not_sent_whole(spark, small):
    assert not _sent_whole(year_jobs.open_answer_codes(spark, small))


def _hit_rate(score: pd.Series, away: pd.Series) -> float:
    ranks, n = score.rank(), away.sum()
    return (ranks[away].sum() - n * (n + 1) / 2) / (n * (len(away) - n))


def test_reuse_risk_ranks_users_and_ignores_their_own_outcome(spark, small):
    clean = jobs.clean_responses(spark, small)
    traits = ["A601", "A602", "A202", "A401"]
    risk = year_jobs.reuse_risk(spark, small).toPandas()
    users = clean.where("A101 = 1").toPandas()
    assert len(risk) == len(users) and risk.risk.between(0, 1).all()
    both = users.merge(risk, on=["export_file", "row_no"])
    known = both[both.A402.between(1, 5)]
    away = known.A402 >= 4
    assert known.risk.mean() == pytest.approx(away.mean(), rel=0.05)
    assert _hit_rate(known.risk, away) > _hit_rate(known.A401.where(known.A401.between(1, 5), 3), away) + 0.05
    one = known.iloc[0]
    own = (F.col("export_file") == one.export_file) & (F.col("row_no") == int(one.row_no))
    turned = clean.withColumn("A402", F.when(own, 6 - F.round("A402") + F.when(F.col("A402") == 3, 2).otherwise(0)).otherwise(F.col("A402")))
    again = models.reuse_risk(turned, traits, ITEMS, "A402").where(own).first()["risk"]
    assert again == pytest.approx(one.risk, abs=1e-9)


def test_reuse_risk_without_known_outcomes(spark, small):
    clean = jobs.clean_responses(spark, small).withColumn("A402", F.lit(-9.0)).limit(20)
    got = models.reuse_risk(clean, ["A401"], ITEMS, "A402").collect()
    assert {r["risk"] for r in got} == {0.5}


def test_open_answers_are_sorted_into_reasons(spark):
    """Made-up answers on two listed reasons, a new one (price) and odd ones."""
    texts = [("Telefon ist mir lieber", 1, 1)] * 3 + [("ich rufe gern an", 2, 1)] * 20 + [("meine Daten gehören mir", 1, 2)] * 20
    texts += [("viel zu teuer", 1, 1)] * 4 + [("RUFE lieber selbst", 1, 1), ("Weltraum", 1, 1), ("!?", 1, 1), ("  ", 1, 1), (None, 2, 2)]
    texts += [(f"{chr(97 + k // 26)}{chr(97 + k % 26)}xyz", 1, 1) for k in range(60)]
    clean = spark.createDataFrame([("f", k, "w", t, float(a), float(b)) for k, (t, a, b) in enumerate(texts)], "export_file string, row_no int, survey_code string, A502 string, phone double, privacy double")
    reasons = spark.createDataFrame([("phone", "Telefon lieber", "Lieber am Telefon"), ("privacy", "Datensicherheit", "Sorge um die Datensicherheit")], "reason string, name string, label string")
    got = {r["row_no"]: (r["kind"], r["reason"]) for r in open_answers.code_answers(clean, "A502", reasons, ["phone", "privacy"]).collect()}
    want = [("listed", "Telefon lieber")] * 23 + [("listed", "Datensicherheit")] * 20 + [("new", "teuer")] * 4
    want += [("listed", "Telefon lieber"), ("single", None), ("unclear", None)]
    assert [got[k] for k in range(len(want))] == want
    assert len(got) == len(texts) - 2 and all(got[k] == ("single", None) for k in range(len(want) + 2, len(texts)))


def test_every_open_answer_of_given_tables_has_one_row(spark, small):
    written = jobs.clean_responses(spark, small).where(F.col("A502").rlike(r"\S")).count()
    got = year_jobs.open_answer_codes(spark, small).toPandas()
    assert len(got) == written and not got.duplicated(["export_file", "row_no"]).any()
    assert got[got.kind == "new"].groupby("reason").size().min() >= 3
