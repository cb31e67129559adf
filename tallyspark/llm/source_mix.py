"""Mix documents from several sources so that each source reaches a target size.

Targets come from filling up to a water level: each source gets words in
proportion to its weight, none more than `max_copies` times what it has, and
the excess goes to the others by weight.  A document is expected
target / size times in the mix.  The whole part of that number is given to every
document as copies; the rest is a fixed-size sample of the source by Pareto
order sampling (Rosen 1997): documents are ranked by the odds of a random number
divided by the odds of being included, and the lowest ranks are taken until the
source has its words.  With document weights, inclusion is unequal within a
source too.

The random numbers come from a hash of each row, so that reruns agree.  Rows that
are equal in id and text get equal numbers and are taken or left together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import free_name, small_side
from tallyspark.session import materialize

NOT_SPACE = r"[^\x20\x09-\x0D]+"
#: Ranks are first counted in so many bins per source; only the rows of the bin
#: in which the sample ends are ordered one by one.
BINS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(NOT_SPACE)), F.lit(0)).cast("long")


def length_weight(text: Column) -> Column:
    """The number of digits of a text's length: a text ten times as long weighs one more."""
    return F.length(F.length(text).cast("string"))


def fill(table: DataFrame, keys: list[str], weight: str, cap: str, total: str, out: str) -> DataFrame:
    """Share `total` among the rows of each key by weight, no row above its cap.

    Rows reach their caps in the order of cap / weight.  With all rows before one
    at their caps, the level would be the remaining total over the remaining
    weight; the true level is the highest of these.
    """
    order = Window.partitionBy(*keys).orderBy(
        F.when(F.col(weight) > 0, F.col(cap) / F.col(weight)).asc_nulls_last()
    )
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max(F.when(F.col("rest_") > 0, (F.col(total) - F.col("before_")) / F.col("rest_")))
    return (
        table.withColumns({"before_": before, "rest_": rest})
        .withColumn("level_", level.over(Window.partitionBy(*keys)))
        .withColumn(out, F.least(cap, F.greatest(F.lit(0.0), F.coalesce("level_", F.lit(0.0)) * F.col(weight))))
        .drop("before_", "rest_", "level_")
    )


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add `weight` to a table of sources: the given weights, repeated, in order of the names."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (place - 1) % len(weights)))


def _uniform(columns: list[Column], seed: int) -> Column:
    """A number in (0, 1) that depends on the values and the seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits.cast("double") + 0.5) / F.lit(float(2**52))


def _rank(u: Column, part: Column) -> Column:
    """The odds of u by the odds of inclusion, brought to 0 to 1 in the same order."""
    ratio = (u / (1 - u)) / (part / (1 - part))
    return ratio / (1 + ratio)


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    epochs: float = 1.5,
    max_copies: int = 2,
    id_column: str = "doc_id",
    document_weight: str | Column | None = None,
    seed: int = 17,
    into: str = "mix",
) -> DataFrame:
    """Every document with the number of copies that the mix takes of it.

    Adds one struct column, named by `into` (a column of that name is replaced): size and taken (words), copies, source_size,
    target.  `epochs` is the size of the mix in passes over all words.
    `document_weight` is a column of weights with few distinct values, to which the
    copies of a document are in proportion within its source, up to `max_copies`; null
    and negative weights count as 0.  Nulls in `source` form a source of their
    own, which comes last; documents without words are never taken.
    """
    given = F.lit(1.0) if document_weight is None else F.col(document_weight) if isinstance(document_weight, str) else document_weight
    weight = F.greatest(F.lit(0.0), F.coalesce(given.cast("double"), F.lit(0.0)))
    row = F.struct(
        word_count(F.col("text")).alias("size"),
        weight.alias("weight"),
        _uniform([F.col(id_column), F.col("text")], seed).alias("u"),
    )
    rows = materialize(docs.select("source", row.alias("row_")).select("source", "row_.*"))
    classes = rows.groupBy("source", F.col("weight").alias("doc_weight")).agg(F.sum("size").alias("words"))
    classes = materialize(classes)
    sources = (
        cycled_weights(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy(F.lit(0))) * F.lit(epochs))
    )
    sources = fill(sources.withColumn("all", F.lit(0)), ["all"], "weight", "cap", "total", "target")
    shares = (
        classes.join(sources.select(F.col("source").alias("s_"), "source_size", "target"), F.col("source").eqNullSafe(F.col("s_")))
        .drop("s_")
        .withColumn("pull", F.col("doc_weight") * F.col("words"))
        .withColumn("most", F.col("words") * F.lit(float(max_copies)))
    )
    shares = fill(shares, ["source"], "pull", "most", "target", "share")
    # Rounding leaves a share a hair off a whole number of copies; such shares count as whole.
    expected = F.when(F.col("words") > 0, F.round(F.col("share") / F.col("words"), 12)).otherwise(F.lit(0.0))
    plan = materialize(
        shares.withColumn("expected", expected).select(
            F.col("source").alias("s_"), "doc_weight", "source_size", "target",
            F.floor("expected").alias("whole"), (F.col("expected") - F.floor("expected")).alias("part"),
            (F.col("words") * (F.col("expected") - F.floor("expected"))).alias("open"),
        )
    )
    # One row per source and document weight: with few of them, the documents need no shuffle.
    near = small_side(plan)
    ranked = (
        rows.join(near(plan), F.col("source").eqNullSafe(F.col("s_")) & (F.col("weight") == F.col("doc_weight")))
        .where((F.col("part") > 0) & (F.col("size") > 0))
        .select("source", "size", _rank(F.col("u"), F.col("part")).alias("rank"))
    )
    cuts = _cuts(ranked, plan.groupBy(F.col("s_").alias("source")).agg(F.sum("open").alias("open")), near)
    plan = plan.join(cuts.select(F.col("source").alias("c_"), "cut"), F.col("s_").eqNullSafe(F.col("c_")), "left").drop("c_")
    row_, plan_ = free_name(docs.columns, "row_"), free_name(docs.columns, "plan_")
    plan = plan.select(F.struct("*").alias(plan_))
    size, u, part = F.col(f"{row_}.size"), F.col(f"{row_}.u"), F.col(f"{plan_}.part")
    chosen = (part > 0) & (_rank(u, part) <= F.col(f"{plan_}.cut"))
    copies = F.when(size > 0, F.col(f"{plan_}.whole") + F.when(chosen, 1).otherwise(0)).otherwise(0)
    result = F.struct(
        size.alias("size"), copies.cast("int").alias("copies"), (size * copies).alias("taken"),
        F.col(f"{plan_}.source_size").alias("source_size"), F.col(f"{plan_}.target").alias("target"),
    )
    same = F.col("source").eqNullSafe(F.col(f"{plan_}.s_"))
    return (
        docs.withColumn(row_, row)
        .join(near(plan), same & (F.col(f"{row_}.weight") == F.col(f"{plan_}.doc_weight")))
        .withColumn(into, result)
        .drop(row_, plan_)
    )


def _cuts(ranked: DataFrame, wanted: DataFrame, near: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per source the highest rank that is taken, so that the words taken come nearest to `open`."""
    bins = ranked.groupBy("source", F.floor(F.col("rank") * BINS).alias("bin")).agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy("bin")
    before = F.sum("words").over(order) - F.col("words")
    bins = bins.withColumn("before", before).join(
        wanted.select(F.col("source").alias("w_"), "open"), F.col("source").eqNullSafe(F.col("w_"))
    )
    last = bins.where((F.col("before") < F.col("open")) & (F.col("before") + F.col("words") >= F.col("open")))
    # Rounding can leave a source that is taken to the end just short of its last bin.
    end = bins.groupBy("source").agg(F.max("bin").alias("bin"), F.max_by("before", "bin").alias("before"), F.first("open").alias("open"))
    last = last.select("source", "bin", "before", "open").unionByName(end).groupBy("source").agg(
        F.min(F.struct("bin", "before", "open")).alias("last")
    )
    last = last.select(F.col("source").alias("l_"), "last.*")
    inside = ranked.join(
        near(last), F.col("source").eqNullSafe(F.col("l_")) & (F.floor(F.col("rank") * BINS) == F.col("bin"))
    )
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    best = (
        inside.withColumn("off", F.abs(so_far - F.col("open")))
        .groupBy("source")
        .agg(F.min(F.struct("off", "rank")).alias("best"), F.first("bin").alias("bin"),
             F.first(F.abs(F.col("before") - F.col("open"))).alias("off_before"))
    )
    none_here = F.col("bin") / F.lit(float(BINS)) - F.lit(1e-12)
    return best.select(
        "source", F.when(F.col("off_before") < F.col("best.off"), none_here).otherwise(F.col("best.rank")).alias("cut")
    )


def expand(docs: DataFrame, into: str = "mix") -> DataFrame:
    """One row per copy of each document of `mix`, without the column that `mix` added."""
    copies = F.array_repeat(F.lit(1), F.col(f"{into}.copies"))
    return docs.withColumn(into, F.explode(copies)).drop(into)
