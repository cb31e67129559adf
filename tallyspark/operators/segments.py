"""Segment profiles: top-box and selection rates for every segment level.

The loop over segment variables is a single pass: each user row is stacked
once per segment (three rows) right before a partial aggregate that keeps a
couple of counters per item, so only those counters are shuffled.  Levels are
decoded to labels on the small result, and equal labels are summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.cells import code_text, percent, round_half_even
from tallyspark.sources.exports import users
from tallyspark.spec import DEFAULT, Questionnaire


def segment_tallies(
    clean: DataFrame,
    rating_items: Sequence[str],
    tick_items: Sequence[str],
    by: Sequence[str],
    spec: Questionnaire = DEFAULT,
) -> DataFrame:
    """Per (by..., segment, level): users and per-item counters.

    level is the segment's numeric value (null is a level of its own).  For
    rating items the counters are answered and top-box; for tick items,
    ticked.  Returns long form (by..., segment, level, users, item, answered,
    top, ticked).
    """
    segments = list(spec.segments)
    items = [*rating_items, *tick_items]
    stacked = (
        users(clean, spec)
        .select(*by, *segments, *items)
        .unpivot([*by, *items], segments, "segment", "level")
    )
    tick = F.lit(spec.tick_code)
    top = list(spec.top_codes)
    aggs = [F.count(F.lit(1)).alias("users")]
    aggs += [
        F.struct(
            F.count(c).alias("answered"),
            F.count_if(F.col(c).isin(top)).alias("top"),
            F.lit(0).cast("long").alias("ticked"),
        ).alias(c)
        for c in rating_items
    ]
    aggs += [
        F.struct(
            F.lit(0).cast("long").alias("answered"),
            F.lit(0).cast("long").alias("top"),
            F.count_if(F.col(c) == tick).alias("ticked"),
        ).alias(c)
        for c in tick_items
    ]
    wide = stacked.groupBy(*by, "segment", "level").agg(*aggs)
    long = wide.unpivot([*by, "segment", "level", "users"], items, "item", "t")
    return long.select(
        *by,
        "segment",
        "level",
        F.col("users").cast("long").alias("users"),
        "item",
        F.col("t.answered").cast("long").alias("answered"),
        F.col("t.top").cast("long").alias("top"),
        F.col("t.ticked").cast("long").alias("ticked"),
    )


def level_labels(tallies: DataFrame, values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Decode numeric levels and sum levels that share a label.

    A level's label is its catalogue meaning, else the code as text; a null
    level stays null.
    """
    lookup = values.select(
        F.col("var_name").alias("_sv"), F.col("code").alias("_sc"), "meaning"
    )
    joined = tallies.join(
        lookup, (F.col("segment") == F.col("_sv")) & (F.col("level") == F.col("_sc")), "left"
    )
    labelled = joined.withColumn("level", F.coalesce("meaning", code_text("level")))
    return labelled.groupBy(*by, "segment", "level", "item").agg(
        F.sum("users").cast("long").alias("users"),
        F.sum("answered").cast("long").alias("answered"),
        F.sum("top").cast("long").alias("top"),
        F.sum("ticked").cast("long").alias("ticked"),
    )


def top_box_by_segment(labelled: DataFrame, battery: str, by: Sequence[str]) -> DataFrame:
    """Top-box share of each rating item per segment level (0 with no answers)."""
    rows = labelled.where(F.col("item").startswith(f"{battery}_"))
    return rows.select(
        *by,
        "segment",
        "level",
        "item",
        F.col("top").alias("n"),
        F.col("answered").alias("base"),
        F.coalesce(round_half_even(percent("top", "answered"), 2), F.lit(0.0)).alias("pct"),
    )


def selection_rate_by_segment(labelled: DataFrame, battery: str, by: Sequence[str]) -> DataFrame:
    """Share of each level's users ticking each item of a battery."""
    rows = labelled.where(F.col("item").startswith(f"{battery}_"))
    return rows.select(
        *by,
        "segment",
        "level",
        "item",
        F.col("ticked").alias("n"),
        F.col("users").alias("base"),
        round_half_even(percent("ticked", "users"), 2).alias("pct"),
    )


def segment_profile(
    top_box: DataFrame, selection: DataFrame, display: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Two rows per level and feature: one per metric, the other metric null.

    position numbers the levels of a segment in code-point order, null last.
    """
    names = display.select(F.col("var_name").alias("item"), "display")
    tb = top_box.join(names, "item", "left").select(
        *by,
        "segment",
        "level",
        F.lit("top_box").alias("metric"),
        F.coalesce("display", "item").alias("feature"),
        F.col("pct").alias("top_box_pct"),
        F.lit(None).cast("double").alias("fulfilled_pct"),
    )
    fu = selection.join(names, "item", "left").select(
        *by,
        "segment",
        "level",
        F.lit("fulfilled").alias("metric"),
        F.coalesce("display", "item").alias("feature"),
        F.lit(None).cast("double").alias("top_box_pct"),
        F.col("pct").alias("fulfilled_pct"),
    )
    both = tb.unionByName(fu)
    order = Window.partitionBy(*by, "segment").orderBy(F.asc_nulls_last("level"))
    return both.withColumn("position", F.dense_rank().over(order).cast("int"))


def segment_matrix(
    profile: DataFrame, category_order: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Feature-by-level grid of one profile metric, in long form.

    Levels are those observed for the segment (null excluded) plus those
    listed for the segment variable; an observed level missing a feature
    shows 0, a listed level never observed shows null.  Listed levels take
    their listed position; other observed levels follow in code-point order.
    """
    metric_value = F.when(F.col("metric") == "top_box", F.col("top_box_pct")).otherwise(
        F.col("fulfilled_pct")
    )
    cells = profile.where(F.col("level").isNotNull()).select(
        *by, "segment", "metric", "feature", "level", metric_value.alias("_value")
    )
    observed = cells.select(*by, "segment", "level").distinct().withColumn(
        "_observed", F.lit(True)
    )
    segments = profile.select(*by, "segment").distinct()
    listed = segments.join(
        category_order.select(
            F.col("var_name").alias("segment"),
            F.col("category").alias("level"),
            F.col("position").alias("_listed"),
        ),
        "segment",
        "inner",
    )
    levels = observed.join(listed, [*by, "segment", "level"], "full")
    max_listed = Window.partitionBy(*by, "segment")
    unlisted_order = Window.partitionBy(*by, "segment", F.col("_listed").isNull()).orderBy("level")
    levels = levels.withColumn(
        "position",
        F.coalesce(
            F.col("_listed"),
            F.coalesce(F.max("_listed").over(max_listed), F.lit(0))
            + F.row_number().over(unlisted_order),
        ).cast("int"),
    )
    features = profile.select(*by, "segment", "metric", "feature").distinct()
    grid = features.join(levels, [*by, "segment"], "inner")
    filled = grid.join(cells, [*by, "segment", "metric", "feature", "level"], "left")
    value = F.coalesce(
        F.col("_value"), F.when(F.col("_observed"), F.lit(0.0))
    )
    return filled.select(
        *by, "segment", "metric", "feature", "level", value.alias("value"), "position"
    )
