"""Composite reports built from the operators' small result tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.cells import fixed_decimals, round_half_even


def feature_comparison(
    top_box: DataFrame, priority: DataFrame, fulfilment: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Top-box, priority and fulfilment percentages per feature.

    The three tables join on the feature text exactly, so a feature worded
    differently in one battery drops out.  position follows the rating
    battery's item order.
    """
    tb = top_box.select(*by, "feature", F.col("pct").alias("top_box_pct"), "column_no")
    pr = priority.select(*by, "feature", F.col("pct").alias("priority_pct"))
    fu = fulfilment.select(*by, "feature", F.col("pct").alias("fulfilled_pct"))
    joined = tb.join(pr, [*by, "feature"], "inner").join(fu, [*by, "feature"], "inner")
    order = Window.partitionBy(*by).orderBy("column_no", "feature") if by else Window.partitionBy(
        F.lit(0)
    ).orderBy("column_no", "feature")
    return joined.select(
        *by,
        "feature",
        "top_box_pct",
        "priority_pct",
        "fulfilled_pct",
        (F.col("priority_pct") - F.col("fulfilled_pct")).alias("gap"),
        F.row_number().over(order).cast("int").alias("position"),
    )


def gap_ranking(comparison: DataFrame, by: Sequence[str]) -> DataFrame:
    """Features ranked by priority minus fulfilment, largest gap first."""
    order = Window.partitionBy(*by).orderBy(F.desc("gap"), F.asc("position"))
    return comparison.select(
        *by,
        "feature",
        "priority_pct",
        "fulfilled_pct",
        "gap",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def wave_trend(top_box: DataFrame, survey_waves: DataFrame) -> DataFrame:
    """Each feature's top-box score across waves in field-period order."""
    waves = survey_waves.select("survey_code", "field_start")
    joined = top_box.join(waves, "survey_code", "inner")
    order = Window.partitionBy("item").orderBy("field_start", "survey_code")
    ranked = joined.withColumn("wave_order", F.row_number().over(order).cast("int"))
    previous = F.lag("pct").over(order)
    return ranked.select(
        "item",
        "survey_code",
        "feature",
        "field_start",
        "wave_order",
        "pct",
        (F.col("pct") - previous).alias("change"),
    )


def describe_survey(singles: DataFrame, multi: DataFrame, merged: DataFrame) -> DataFrame:
    """Union of single-question, multi-response and merged tables."""
    cols = ["survey_code", "kind", "var", "answer", "n", "base", "pct", "position"]
    s = singles.select(F.lit("single").alias("kind"), "*").select(*cols)
    m = multi.select(
        F.lit("multi").alias("kind"),
        "survey_code",
        F.col("battery").alias("var"),
        F.col("option").alias("answer"),
        "n",
        "base",
        "pct",
        "position",
    ).select(*cols)
    g = merged.select(
        F.lit("merged").alias("kind"),
        "survey_code",
        F.col("battery").alias("var"),
        F.col("option").alias("answer"),
        "n",
        "base",
        "pct",
        "position",
    ).select(*cols)
    return s.unionByName(m).unionByName(g)


def annotated_distribution(scale: DataFrame) -> DataFrame:
    """Chart-ready distribution: legend text and a one-decimal annotation."""
    return scale.select(
        "survey_code",
        "var",
        "answer",
        "n",
        "pct",
        "position",
        F.concat_ws(": ", F.col("position").cast("string"), F.col("answer")).alias("legend"),
        fixed_decimals(round_half_even("pct", 1), 1).alias("annotation"),
    )


def labelled_correlations(matrix: DataFrame, display: DataFrame) -> DataFrame:
    """Spearman matrix with display names on both axes."""
    names = display.select("var_name", "display")
    x = names.select(F.col("var_name").alias("var_x"), F.col("display").alias("name_x"))
    y = names.select(F.col("var_name").alias("var_y"), F.col("display").alias("name_y"))
    out = matrix.join(x, "var_x", "left").join(y, "var_y", "left")
    return out.select(
        "survey_code",
        "var_x",
        "var_y",
        F.coalesce("name_x", "var_x").alias("name_x"),
        F.coalesce("name_y", "var_y").alias("name_y"),
        "n",
        "rho",
    )


def distinct_names(display: dict[str, str]) -> dict[str, str]:
    """Display names that can head the columns of a file: equal ones also name their variable."""
    often = Counter(name.lower() for name in display.values())
    return {var: name if often[name.lower()] == 1 else f"{name} ({var})" for var, name in display.items()}


def spearman_summary(pair: DataFrame, x: str, y: str) -> DataFrame:
    """Add the one-line text summary of a Spearman pair."""
    text = F.coalesce(fixed_decimals("rho", 3), F.lit("nan"))
    return pair.withColumn("summary", F.concat(F.lit(f"Spearman rho {x} vs {y}: "), text))
