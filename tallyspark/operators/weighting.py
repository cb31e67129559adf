"""Weights that balance answers over survey waves, and figures that use them.

Weights depend on a respondent's wave and segment values alone, so they are
worked out on a count table with a row per combination of these.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.exports import users
from tallyspark.spec import DEFAULT, Questionnaire


def _raked(counts: np.ndarray, codes: list[np.ndarray], goals: list[np.ndarray]) -> np.ndarray:
    """Weights whose sums meet the goals of every margin, by iterative proportional fitting.

    Where no weights meet all goals, those after the last step are returned.
    """
    weight = np.ones(len(counts))
    for _ in range(5000):
        off = 0.0
        for code, goal in zip(codes, goals, strict=True):
            ratio = goal / np.bincount(code, counts * weight)
            off = max(off, float(np.abs(ratio - 1).max()))
            weight *= ratio[code]
        if off < 1e-10:
            break
    return weight


def cell_weights(clean: DataFrame, margins: Sequence[str], wave: str = "survey_code") -> DataFrame:
    """Table (wave, margins..., weight) for answers with a value in every margin.

    Every wave gets the same sum of weights, and every value of a margin keeps its
    number of answers.  The driver works on one row per combination that occurs,
    whose number the questionnaire bounds.
    """
    keys = [wave, *margins]
    present = clean.select(*keys).dropna()
    cells = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).toPandas()
    if len(cells):
        counts = cells["n"].to_numpy(float)
        codes = [cells[k].factorize()[0] for k in keys]
        goals = [np.bincount(c, counts) for c in codes]
        goals[0] = np.full(len(goals[0]), counts.sum() / len(goals[0]))
        cells["weight"] = _raked(counts, codes, goals)
    rows = [] if cells.empty else [(str(r[0]), *map(float, r[1:])) for r in cells[[*keys, "weight"]].itertuples(index=False)]
    schema = ", ".join([f"`{wave}` string", *(f"`{m}` double" for m in margins), "weight double"])
    return clean.sparkSession.createDataFrame(rows, schema)


def answer_weights(clean: DataFrame, margins: Sequence[str]) -> DataFrame:
    """The weight of every answer that has a value in each margin."""
    return clean.join(cell_weights(clean, margins), ["survey_code", *margins]).select(
        "export_file", "row_no", "survey_code", "weight"
    )


def weighted_scores(
    clean: DataFrame, items: Sequence[str], margins: Sequence[str], spec: Questionnaire = DEFAULT
) -> DataFrame:
    """Weighted mean and top-box share of each item over users, with a margin of error.

    Answers are counted per weight cell, item and value before the weights are
    joined.  `effective_n` is the size of an unweighted sample of equal precision.
    """
    keys = ["survey_code", *margins]
    long = users(clean, spec).select(*keys, *items).unpivot(keys, list(items), "item", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy(*keys, "item", "value").agg(F.count(F.lit(1)).alias("n"))
    weighted = counts.join(cell_weights(clean, margins), keys)
    w = F.col("n") * F.col("weight")
    total, top = F.sum(w), F.coalesce(F.sum(F.when(F.col("value").isin(*spec.top_codes), w)), F.lit(0.0))
    scores = weighted.groupBy("item").agg(
        F.sum("n").cast("long").alias("n"),
        (F.sum(w * F.col("value")) / total).alias("mean"),
        F.least(F.lit(1.0), top / total).alias("p"),
        (total * total / F.sum(w * F.col("weight"))).alias("effective_n"),
    )
    margin = 196.0 * F.sqrt(F.col("p") * (1.0 - F.col("p")) / F.col("effective_n"))
    return scores.select("item", "n", "mean", (F.col("p") * 100.0).alias("top_box_pct"), "effective_n", margin.alias("margin"))
