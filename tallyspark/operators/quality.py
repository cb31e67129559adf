"""Data-quality checks over the typed answers.

Routing and missingness are counted with one wide aggregate per wave and
cohort (a few counters per column), then unpivoted; decoding and unmapped
codes work on the long answer form against the value catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.cells import code_text, percent, round_half_even
from tallyspark.operators.tabulate import routed
from tallyspark.sources.exports import with_cohort
from tallyspark.spec import DEFAULT, Questionnaire


def _per_cohort(clean: DataFrame, spec: Questionnaire, measure) -> DataFrame:
    numeric = spec.numeric_columns(clean.columns)
    ids = ["survey_code", "cohort"]
    wide = with_cohort(clean, spec).groupBy(*ids).agg(
        F.count(F.lit(1)).alias("rows"), *[measure(c).alias(c) for c in numeric]
    )
    return wide.unpivot([*ids, "rows"], numeric, "var", "count")


def routing_violations(clean: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Answered questions the respondent's cohort was not routed to."""
    per = _per_cohort(clean, spec, lambda c: F.count(c))
    off_route = per.where(~routed(F.col("var"), F.col("cohort"), spec))
    out = off_route.groupBy("survey_code", F.col("var").alias("var_name")).agg(
        F.sum("count").cast("long").alias("n")
    )
    return out.where(F.col("n") > 0)


def missing_answer_rates(clean: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Share of each variable's routed base whose answer is missing."""
    per = _per_cohort(clean, spec, lambda c: F.count_if(F.col(c).isNull()))
    on_route = per.where(routed(F.col("var"), F.col("cohort"), spec))
    out = on_route.groupBy("survey_code", "var").agg(
        F.sum("rows").cast("long").alias("base"), F.sum("count").cast("long").alias("missing")
    )
    return out.where(F.col("base") > 0).select(
        "survey_code",
        "var",
        "base",
        "missing",
        round_half_even(percent("missing", "base"), 2).alias("pct"),
    )


def decoded_answers(long: DataFrame, values: DataFrame) -> DataFrame:
    """Every non-null single-question answer with its label.

    Unmapped codes keep their code as text.  The value catalogue is small, so
    Spark broadcasts it and the join runs map-side, whatever the skew of the
    answer codes.
    """
    singles = long.where(F.col("battery").isNull() & F.col("value").isNotNull())
    lookup = values.select(
        F.col("var_name").alias("_dv"), F.col("code").alias("_dc"), "meaning"
    )
    joined = singles.join(
        lookup, (F.col("var") == F.col("_dv")) & (F.col("value") == F.col("_dc")), "left"
    )
    return joined.select(
        "export_file",
        "row_no",
        "survey_code",
        "var",
        "value",
        F.coalesce("meaning", code_text("value")).alias("label"),
        F.col("meaning").isNotNull().alias("mapped"),
    )


def unmapped_codes(long: DataFrame, values: DataFrame) -> DataFrame:
    """Observed codes without a label, for variables that have labels."""
    counts = (
        long.where(F.col("value").isNotNull())
        .groupBy("survey_code", "var", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    labelled_vars = values.select(F.col("var_name").alias("var")).distinct()
    lookup = values.select(F.col("var_name").alias("var"), F.col("code").alias("value"))
    return counts.join(labelled_vars, "var", "left_semi").join(
        lookup, ["var", "value"], "left_anti"
    ).select("survey_code", "var", "value", "n")
