"""Answers for publication, in which nobody stands out by wave and personal traits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def released(answers: DataFrame, traits: Sequence[str], least: int = 5) -> DataFrame:
    """The rows of ``answers`` (survey_code and values), so that each cell has at least ``least`` rows.

    A cell is all rows of a wave with equal ``traits``.  In small cells the last trait becomes
    null, then the last two, and so on; what is still small is left out.  This is decided on the
    table of cells, whose size does not grow with the answers.
    """
    keys = ["survey_code", *traits]
    cells = answers.groupBy(*keys).agg(F.count("*").alias("n"))
    now = cells.select(*(F.col(c).alias(f"old_{c}") for c in keys), *keys, "n")
    for step in range(1, len(traits) + 1):
        small = F.sum("n").over(Window.partitionBy(*keys)) < least
        now = now.withColumn("small", small).withColumns({c: F.when(~F.col("small"), F.col(c)) for c in traits[-step:]})
    kept = now.withColumn("left", F.sum("n").over(Window.partitionBy(*keys))).where(F.col("left") >= least)
    new = kept.select(*(F.col(f"old_{c}") for c in keys), *(F.col(c).alias(f"new_{c}") for c in traits))
    same: Column = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in keys))
    joined = answers.join(F.broadcast(new), same)
    return joined.select(*(F.col(f"new_{c}").alias(c) if c in traits else F.col(c) for c in answers.columns))


def checked(release: DataFrame, traits: Sequence[str], least: int = 5) -> DataFrame:
    """The written release, after making sure that it has no smaller cell."""
    small = release.groupBy("survey_code", *traits).count().where(F.col("count") < least)
    if not small.isEmpty():
        raise ValueError(f"the release has cells of fewer than {least} rows")
    return release
