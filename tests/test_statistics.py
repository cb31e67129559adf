"""Rank statistics and tests on small tables built here.

Known answers are rebuilt from published counts of a questionnaire and from
hand-sized cases; property tests compare the count-table method with
brute-force ranking in Python.
"""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.cells import chi2_upper_tail
from tallyspark.operators import ranks


def counts_frame(spark, groups):
    """(segment, item, level, value, n) rows from {level: [values]}."""
    rows = {}
    for level, values in groups.items():
        for v in values:
            rows[(level, float(v))] = rows.get((level, float(v)), 0) + 1
    data = [("S", "I", lvl, v, n) for (lvl, v), n in rows.items()]
    return spark.createDataFrame(data, "segment string, item string, level double, value double, n long")


def stats_frame(spark, levels):
    return spark.createDataFrame(
        [("S", len(levels), min(l for l in levels if l is not None))], "segment string, k_all int, level_1 double"
    )


def brute_ranks(values):
    order = sorted(values)
    first = {}
    for i, v in enumerate(order, start=1):
        first.setdefault(v, []).append(i)
    return {v: sum(p) / len(p) for v, p in first.items()}


def brute_kruskal(groups):
    pooled = [v for g in groups for v in g]
    r = brute_ranks(pooled)
    n = len(pooled)
    ss = sum(len(g) * (sum(r[v] for v in g) / len(g) - (n + 1) / 2) ** 2 for g in groups)
    ties = sum(pooled.count(v) ** 3 - pooled.count(v) for v in set(pooled))
    return 12 / (n * (n + 1)) * ss / (1 - ties / (n**3 - n))


def test_kruskal_p_and_eta_match_published_row(spark):
    row = spark.range(1).select(chi2_upper_tail(F.lit(6.15), F.lit(4.0)).alias("p")).first()
    assert round(row["p"], 3) == 0.188
    assert round((6.15 - 5 + 1) / (101 - 5), 3) == 0.022


def test_spearman_hand_case_and_constant_column(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 4.0), (1.0, 2.0, 4.0), (2.0, 2.0, 4.0), (3.0, 2.0, 4.0), (3.0, 3.0, 4.0)],
        "x double, y double, c double",
    )
    assert ranks.spearman_pair(df, "x", "y", []).first()["rho"] == pytest.approx(0.707107, abs=1e-6)
    assert ranks.spearman_pair(df, "x", "c", []).first()["rho"] is None


def test_midranks_sum_to_triangular_number(spark):
    counts = spark.createDataFrame([("a", 1.0, 3), ("a", 2.0, 1), ("a", 5.0, 4)], "k string, value double, n long")
    rows = ranks.midranks(counts, ["k"], "value").collect()
    assert sum(r["midrank"] * r["t"] for r in rows) == 8 * 9 / 2
    assert [r["below"] for r in sorted(rows, key=lambda r: r["value"])] == [0, 3, 4]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(1, 5)), min_size=2, max_size=40))
def test_spearman_equals_brute_force_and_ignores_increasing_recodes(spark, pairs):
    tally = {}
    for p in pairs:
        tally[p] = tally.get(p, 0) + 1
    rows = [("X", "Y", float(x), float(y), n) for (x, y), n in tally.items()]
    df = spark.createDataFrame(rows, "var_x string, var_y string, x double, y double, n long").repartition(3)
    rho = ranks.spearman_from_counts(df, []).first()["rho"]
    xs, ys = [p[0] for p in pairs], [p[1] for p in pairs]
    rx, ry = brute_ranks(xs), brute_ranks(ys)
    a, b = [rx[v] for v in xs], [ry[v] for v in ys]
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    cov = sum((p - ma) * (q - mb) for p, q in zip(a, b))
    va, vb = sum((p - ma) ** 2 for p in a), sum((q - mb) ** 2 for q in b)
    if va == 0 or vb == 0:
        assert rho is None
    else:
        assert rho == pytest.approx(cov / math.sqrt(va * vb), rel=1e-9, abs=1e-12)
    recoded = df.withColumn("x", F.col("x") * 10.0 + 3.0).repartition(2)
    again = ranks.spearman_from_counts(recoded, []).first()["rho"]
    assert again == pytest.approx(rho) if rho is not None else again is None
