"""Correlations and segment counts on small answers made up for the test."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tallyspark.operators import ranks
from tallyspark.plans.reports import distinct_names
from tallyspark.plans.reports import spearman_summary


def test_matrix_equals_ranking_every_complete_row(spark):
    draw = random.Random(2)
    rows = [(k % 2, *(draw.choice([None, 1.0, 2.0, 3.0, 7.0, -9.0]) if draw.random() < 0.5 else float(k % 4) for _ in range(3)), 5.0) for k in range(300)]
    df = spark.createDataFrame(rows, "wave int, a double, b double, c double, d double")
    got = {(r["wave"], r["var_x"], r["var_y"]): (r["n"], r["rho"]) for r in ranks.spearman_matrix(df, ["a", "b", "c", "d"], ["wave"]).collect()}
    for wave, part in df.toPandas().dropna().groupby("wave"):
        rho = part[["a", "b", "c", "d"]].rank().corr()
        for x in rho:
            for y in rho:
                n, found = got.pop((wave, x, y))
                assert n == len(part)
                assert found is None if pd.isna(rho.loc[x, y]) else found == pytest.approx(rho.loc[x, y])
    assert not got


def test_a_wave_without_pairs_has_a_row(spark):
    df = spark.createDataFrame([("w1", 1.0, 2.0), ("w1", 2.0, 3.0), ("w1", None, 3.0), ("w2", 1.0, None), ("w2", None, None)], "wave string, a double, b double")
    pair = spearman_summary(ranks.spearman_pair(df, "a", "b", ["wave"]), "a", "b")
    got = {r["wave"]: (r["n"], r["rho"], r["summary"]) for r in pair.collect()}
    assert got == {"w1": (2, 1.0, "Spearman rho a vs b: 1.000"), "w2": (0, None, "Spearman rho a vs b: nan")}


def test_equal_display_names_are_told_apart():
    assert distinct_names({"A1": "Speed", "A2": "speed", "A3": "Price"}) == {"A1": "Speed (A1)", "A2": "speed (A2)", "A3": "Price"}
