"""Average ranks and Spearman correlation, computed from count tables.

Ranks are never assigned to respondent rows: a global ``rank()`` would pull
every row of a group into one task.  Instead respondents are reduced to
counts per distinct value (or value pair), and the midrank of a value is
``below + (t + 1) / 2`` from a running total over those few rows.  Spearman's
rho is then the count-weighted Pearson correlation of the midranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import materialize


def midranks(counts: DataFrame, keys: Sequence[str], value: str, n: str = "n") -> DataFrame:
    """Add t, below, midrank and tie_term to a table of value counts.

    ``counts`` holds one row per (keys..., value) with its count ``n``.
    """
    per_value = counts.groupBy(*keys, value).agg(F.sum(n).cast("long").alias("t"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = F.sum("t").over(running)
    t = F.col("t").cast("double")
    return per_value.select(
        *keys,
        value,
        "t",
        (cum - F.col("t")).cast("long").alias("below"),
        ((cum - F.col("t")).cast("double") + (t + 1.0) / 2.0).alias("midrank"),
        (t * t * t - t).alias("tie_term"),
    )


def pair_counts(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Counts per (by..., var_x, var_y, x, y) over rows where both are present.

    Other rows are one pair of nulls with a count of 0, so that groups without pairs stay.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    values = [F.when(both, F.col(c).cast("double")).alias(name) for name, c in (("x", x), ("y", y))]
    names = F.lit(x).alias("var_x"), F.lit(y).alias("var_y")
    return df.select(*by, *names, *values).groupBy(*by, "var_x", "var_y", "x", "y").agg(F.count("x").alias("n"))


def with_midranks(counts: DataFrame, keys: Sequence[str], value: str, n: str = "n", prefix: str = ""):
    """Add ``<prefix>t``, ``<prefix>below`` and ``<prefix>rank`` to count rows.

    Rows are (keys..., value, ..., n) and a value may occur on several rows
    (one per group).  t is the value's total count and below the count of
    smaller values, both from windows partitioned by the keys, so a table
    already partitioned by the keys needs no further exchange.
    """
    same = Window.partitionBy(*keys, value)
    upto = Window.partitionBy(*keys).orderBy(value).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    t = F.sum(n).over(same).cast("double")
    cum = F.sum(n).over(upto).cast("double")
    return (
        counts.withColumn(f"{prefix}t", t)
        .withColumn(f"{prefix}below", cum - F.col(f"{prefix}t"))
        .withColumn(f"{prefix}rank", F.col(f"{prefix}below") + (F.col(f"{prefix}t") + 1.0) / 2.0)
    )


def spearman_from_counts(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Spearman's rho per (by..., var_x, var_y) from :func:`pair_counts`.

    The pair counts are partitioned once by the pair keys; the midranks of
    both margins are windows over that partitioning and the final sums an
    aggregate over it, so no further exchange is needed.  rho is null when
    fewer than two rows are paired or either side is constant; a variable
    paired with itself gives exactly 1 when defined.  All arithmetic is on
    doubles, so large counts cannot overflow.
    """
    keys = [*by, "var_x", "var_y"]
    parted = pairs.repartition(*keys)
    ranked = with_midranks(with_midranks(parted, keys, "x", prefix="x_"), keys, "y", prefix="y_")
    total = F.sum("n").over(Window.partitionBy(*keys)).cast("double")
    centred = ranked.withColumn("total_n", total).withColumn("centre", (F.col("total_n") + 1.0) / 2.0)
    dx = F.col("x_rank") - F.col("centre")
    dy = F.col("y_rank") - F.col("centre")
    out = centred.groupBy(*keys).agg(
        F.first("total_n").alias("total_n"),
        F.sum(F.col("n") * dx * dy).alias("cov"),
        F.sum(F.col("n") * dx * dx).alias("vx"),
        F.sum(F.col("n") * dy * dy).alias("vy"),
    )
    defined = (F.col("total_n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    rho = F.when(
        defined,
        F.when(F.col("var_x") == F.col("var_y"), F.lit(1.0)).otherwise(
            F.least(
                F.lit(1.0),
                F.greatest(F.lit(-1.0), F.try_divide(F.col("cov"), F.sqrt(F.col("vx") * F.col("vy")))),
            )
        ),
    )
    return out.select(*keys, F.col("total_n").cast("long").alias("n"), rho.alias("rho"))


def spearman_pair(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Spearman's rho of two columns over the rows where both are present; a group without any has n = 0."""
    return spearman_from_counts(pair_counts(df, x, y, by), by)


def spearman_matrix(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Full ordered-pair matrix after listwise deletion of incomplete rows.

    Rows are reduced to counts of distinct answer patterns.  The margins of these counts give
    the midrank of every value, and one aggregate over the patterns sums the products of all
    pairs of centred midranks, so no row is repeated for each pair.
    """
    complete = df.dropna(subset=list(columns))
    patterns = materialize(complete.groupBy(*by, *columns).agg(F.count("*").alias("n_")))
    margins = patterns.unpivot([*by, "n_"], list(columns), "var_", "value_")
    values = midranks(margins, [*by, "var_"], "value_", "n_")
    # One row for each group: for every column, a map from value to midrank.
    entry = F.struct("value_", "midrank")
    maps = values.groupBy(*by).agg(
        *(F.map_from_entries(F.collect_list(F.when(F.col("var_") == c, entry))).alias(f"ranks_{c}") for c in columns),
        F.sum(F.when(F.col("var_") == columns[0], F.col("t"))).alias("total_"),
    )
    joined = patterns.join(maps, list(by)) if by else patterns.join(maps, F.lit(True))
    centre = (F.col("total_") + 1.0) / 2.0
    centred = joined.select(*by, "n_", *((F.element_at(f"ranks_{c}", F.col(c)) - centre).alias(c) for c in columns))
    upper = [(x, y) for i, x in enumerate(columns) for y in columns[i:]]
    sums = centred.groupBy(*by).agg(
        F.sum("n_").alias("n"), *(F.sum(F.col("n_") * F.col(x) * F.col(y)).alias(f"{x} {y}") for x, y in upper)
    )

    def rho(x: str, y: str) -> Column:
        spread = F.col(f"{x} {x}"), F.col(f"{y} {y}")
        known = (F.col("n") >= 2) & (spread[0] > 0) & (spread[1] > 0)
        cross = F.col(f"{x} {y}" if (x, y) in upper else f"{y} {x}")
        return F.when(known, F.lit(1.0) if x == y else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cross / F.sqrt(spread[0] * spread[1]))))

    cells = [F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"), "n", rho(x, y).alias("rho")) for x in columns for y in columns]
    return sums.select(*by, F.inline(F.array(*cells)))
