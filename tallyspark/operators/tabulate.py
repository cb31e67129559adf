"""Frequency tables, multiple-response tables, top-box scores and summaries.

Plan shape: respondents are reduced to small count tables first (one partial
and one final hash aggregate around a single exchange); decoding, labelling,
aliasing, shares and positions are then computed on those counts.  Labels are
never attached per respondent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.cells import after_prefix, percent, round_half_even
from tallyspark.sources.codebooks import apply_aliases
from tallyspark.sources.exports import users, with_cohort
from tallyspark.spec import DEFAULT, NON_USER, USER, Questionnaire


def routed(var: Column, cohort: Column, spec: Questionnaire = DEFAULT) -> Column:
    """True when a (variable, cohort) cell is in the variable's routed base."""
    everyone = list(spec.everyone)
    non_user = [b for b, c in spec.batteries.items() if c == NON_USER]
    prefix = F.get(F.split(var, "_", 2), 0)
    return (
        F.when(var.isin(everyone), F.lit(True))
        .when(var.contains("_") & prefix.isin(non_user), cohort == NON_USER)
        .otherwise(cohort == USER)
    )


def value_counts(
    clean: DataFrame, columns: Sequence[str], by: Sequence[str], spec: Questionnaire = DEFAULT
) -> DataFrame:
    """Counts per (by..., cohort, var, value) over all answer rows.

    Null values are kept as their own value.  Routing is applied afterwards,
    on this small table, so one scan serves every base.
    """
    ids = [*by, "cohort"]
    stacked = with_cohort(clean, spec).select(*ids, *columns).unpivot(ids, list(columns), "var", "value")
    return stacked.groupBy(*ids, "var", "value").agg(F.count(F.lit(1)).alias("n"))


def decode(
    counts: DataFrame, values: DataFrame, spec: Questionnaire = DEFAULT, blank_code: bool = True
) -> DataFrame:
    """Attach ``meaning`` for (var, value); blanks take the -9 meaning when mapped."""
    lookup = values.select(
        F.col("var_name").alias("_dv"), F.col("code").alias("_dc"), F.col("meaning")
    )
    key = F.coalesce(F.col("value"), F.lit(spec.missing_code)) if blank_code else F.col("value")
    keyed = counts.withColumn("_key", key)
    joined = keyed.join(
        lookup, (F.col("var") == F.col("_dv")) & (F.col("_key") == F.col("_dc")), "left"
    )
    return joined.drop("_dv", "_dc", "_key")


def answer_labels(
    questions: DataFrame, values: DataFrame, aliases: DataFrame, spec: Questionnaire = DEFAULT
) -> DataFrame:
    """Display label of every labelled code of the tabulated questions.

    Built from the codebooks alone: (var, code, answer), where answer is the
    meaning after its group prefix, aliased, and a row with a null code
    carries the variable's label for unmapped answers.
    """
    qs = questions.select(F.col("var_name").alias("var")).distinct()
    coded = values.select(
        F.col("var_name").alias("var"), "code", after_prefix("meaning").alias("text")
    ).join(qs, "var", "left_semi")
    missing = qs.select(
        "var",
        F.lit(None).cast("double").alias("code"),
        after_prefix(F.lit(spec.missing_label)).alias("text"),
    )
    labels = coded.unionByName(missing)
    return apply_aliases(labels, "var", "text", aliases, "answer").select("var", "code", "answer")


def frequencies(
    counts: DataFrame,
    questions: DataFrame,
    values: DataFrame,
    aliases: DataFrame,
    by: Sequence[str],
    spec: Questionnaire = DEFAULT,
) -> DataFrame:
    """Frequency table per (by..., var, answer) on each question's routed base.

    ``counts`` comes from :func:`value_counts`; ``questions`` lists the
    variables to tabulate (column ``var_name``).  A blank answer takes the
    label of the missing code when that code is labelled; other unmapped
    codes take the missing label.  Labels lose their group prefix and are
    aliased; equal labels are summed.  The label table comes from the
    codebooks only, so the counts feed a single branch of the plan.  pct is
    n / base * 100, two places, half to even; position ranks answers by n
    descending, then label.
    """
    labels = answer_labels(questions, values, aliases, spec)
    coded = labels.where(F.col("code").isNotNull()).select(
        F.col("var").alias("_lv"), F.col("code").alias("_lc"), F.col("answer").alias("_coded")
    )
    fallback = labels.where(F.col("code").isNull()).select(
        F.col("var").alias("_fv"), F.col("answer").alias("_missing")
    )
    based = counts.where(routed(F.col("var"), F.col("cohort"), spec))
    key = F.coalesce(F.col("value"), F.lit(spec.missing_code))
    decoded = based.join(fallback, F.col("var") == F.col("_fv"), "inner").join(
        coded, (F.col("var") == F.col("_lv")) & (key == F.col("_lc")), "left"
    )
    answer = F.coalesce("_coded", "_missing")
    per_answer = decoded.groupBy(*by, "var", answer.alias("answer")).agg(
        F.sum("n").cast("long").alias("n")
    )
    table = Window.partitionBy(*by, "var")
    with_base = per_answer.withColumn("base", F.sum("n").over(table).cast("long"))
    return with_base.select(
        *by,
        "var",
        "answer",
        "n",
        "base",
        round_half_even(percent("n", "base"), 2).alias("pct"),
        F.row_number()
        .over(table.orderBy(F.desc("n"), F.asc("answer")))
        .cast("int")
        .alias("position"),
    )


def single_questions(variables: DataFrame, columns: Sequence[str], spec: Questionnaire = DEFAULT):
    """Catalogued categorical questions named without '_' that have a column."""
    singles = spec.single_questions(list(columns))
    return variables.where(
        F.col("var_type").isin(list(spec.categorical_types))
        & ~F.col("var_name").contains("_")
        & F.col("var_name").isin(singles)
    )


def full_scale_distribution(
    freq: DataFrame, category_order: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Conform frequency tables to their listed categories.

    Every listed category gets a row (0 when unchosen); unlisted answers are
    dropped and percents recomputed on the kept total.
    """
    tables = freq.select(*by, "var").distinct()
    listed = category_order.select(
        F.col("var_name").alias("var"), F.col("category").alias("answer"), "position"
    )
    grid = tables.join(listed, "var", "inner")
    found = freq.select(*by, "var", "answer", F.col("n").alias("_n"))
    conformed = grid.join(found, [*by, "var", "answer"], "left").withColumn(
        "n", F.coalesce("_n", F.lit(0)).cast("long")
    )
    with_base = conformed.withColumn(
        "base", F.sum("n").over(Window.partitionBy(*by, "var")).cast("long")
    )
    return with_base.select(
        *by,
        "var",
        "answer",
        "n",
        "base",
        round_half_even(percent("n", "base"), 2).alias("pct"),
        F.col("position").cast("int").alias("position"),
    )


def item_tallies(
    clean: DataFrame, items: Sequence[str], by: Sequence[str], spec: Questionnaire = DEFAULT
) -> DataFrame:
    """Per (by..., cohort) and item: rows, answered, ticked and top-box counts.

    One wide aggregate with four counters per item replaces a fan-out of
    respondents into item rows; the small result is unpivoted afterwards.
    """
    ids = [*by, "cohort"]
    tick = F.lit(spec.tick_code)
    top = list(spec.top_codes)
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.struct(
            F.count(c).alias("answered"),
            F.count_if(F.col(c) == tick).alias("ticked"),
            F.count_if(F.col(c).isin(top)).alias("top"),
        ).alias(c)
        for c in items
    ]
    wide = with_cohort(clean, spec).groupBy(*ids).agg(*aggs)
    long = wide.unpivot([*ids, "rows"], list(items), "item", "t")
    return long.select(
        *ids,
        "rows",
        "item",
        F.col("t.answered").alias("answered"),
        F.col("t.ticked").alias("ticked"),
        F.col("t.top").alias("top"),
    )


def multi_response_tables(
    tallies: DataFrame,
    display: DataFrame,
    batteries: Sequence[str],
    by: Sequence[str],
    spec: Questionnaire = DEFAULT,
) -> DataFrame:
    """Ticks per option and each option's share of all the battery's ticks.

    A battery is tabulated on its routed cohort, for every wave where that
    cohort has answer rows; options with no ticks stay in the table.
    """
    battery = F.get(F.split(F.col("item"), "_", 2), 0)
    cohort_of = F.create_map(
        *[x for b in batteries for x in (F.lit(b), F.lit(spec.batteries[b]))]
    )
    rows = (
        tallies.withColumn("battery", battery)
        .where(F.col("battery").isin(list(batteries)))
        .where(F.col("cohort") == F.element_at(cohort_of, F.col("battery")))
        .where(F.col("rows") > 0)
    )
    names = display.select(
        F.col("var_name").alias("item"), "display", "catalogue_position", "column_no"
    )
    named = rows.join(names, "item", "left")
    table = Window.partitionBy(*by, "battery")
    order = Window.partitionBy(*by, "battery").orderBy(
        F.asc_nulls_last("catalogue_position"), "column_no", "item"
    )
    out = named.withColumn("base", F.sum("ticked").over(table).cast("long"))
    return out.select(
        *by,
        "battery",
        "item",
        F.coalesce("display", "item").alias("option"),
        F.col("ticked").cast("long").alias("n"),
        "base",
        round_half_even(percent("ticked", "base"), 2).alias("pct"),
        F.row_number().over(order).cast("int").alias("position"),
    )


def merged_multi_response(
    multi: DataFrame,
    display: DataFrame,
    aliases: DataFrame,
    category_order: DataFrame,
    batteries: Sequence[str],
    by: Sequence[str],
    spec: Questionnaire = DEFAULT,
) -> DataFrame:
    """Multi-response tables with equal labels summed and 'other' pooled.

    Labels containing the other-marker (case-sensitive) become the marker;
    the rest are aliased.  Rows follow the listed category order; listed
    categories without ticks rows keep null n and pct.
    """
    rows = multi.where(F.col("battery").isin(list(batteries)))
    names = display.select(F.col("var_name").alias("item"), "stripped", F.col("display").alias("_aliased"))
    labelled = rows.join(names, "item", "left").withColumn(
        "stripped", F.coalesce("stripped", "item")
    ).withColumn("_aliased", F.coalesce("_aliased", "stripped"))
    marker = spec.other_marker
    pooled = labelled.withColumn(
        "label",
        F.when(F.col("stripped").contains(marker), F.lit(marker)).otherwise(F.col("_aliased")),
    )
    summed = pooled.groupBy(*by, "battery", "label").agg(F.sum("n").cast("long").alias("n"))
    bases = rows.groupBy(*by, "battery").agg(F.max("base").cast("long").alias("base"))
    listed = category_order.select(
        F.col("var_name").alias("battery"), F.col("category").alias("option"), "position"
    )
    grid = bases.join(listed, "battery", "inner")
    found = summed.select(*by, "battery", F.col("label").alias("option"), "n")
    out = grid.join(found, [*by, "battery", "option"], "left")
    return out.select(
        *by,
        "battery",
        "option",
        "n",
        "base",
        round_half_even(percent("n", "base"), 1).alias("pct"),
        F.col("position").cast("int").alias("position"),
    )


def percent_of_cases(
    tallies: DataFrame,
    display: DataFrame,
    batteries: Sequence[str],
    by: Sequence[str],
    spec: Questionnaire = DEFAULT,
) -> DataFrame:
    """Share of users ticking each item, on the user base (unrounded)."""
    battery = F.get(F.split(F.col("item"), "_", 2), 0)
    rows = (
        tallies.where(F.col("cohort") == USER)
        .where(F.col("rows") > 0)
        .withColumn("battery", battery)
        .where(F.col("battery").isin(list(batteries)))
    )
    names = display.select(F.col("var_name").alias("item"), "display")
    named = rows.join(names, "item", "left")
    return named.select(
        *by,
        "battery",
        "item",
        F.coalesce("display", "item").alias("feature"),
        F.col("ticked").cast("long").alias("n"),
        F.col("rows").cast("long").alias("base"),
        percent("ticked", "rows").alias("pct"),
    )


def top_box_scores(
    tallies: DataFrame,
    display: DataFrame,
    battery: str,
    by: Sequence[str],
    spec: Questionnaire = DEFAULT,
) -> DataFrame:
    """Users' share of non-missing answers in the top codes, 0 when none."""
    rows = (
        tallies.where(F.col("cohort") == USER)
        .where(F.col("rows") > 0)
        .where(F.col("item").startswith(f"{battery}_"))
    )
    names = display.select(F.col("var_name").alias("item"), "display", "column_no")
    named = rows.join(names, "item", "left")
    return named.select(
        *by,
        "item",
        F.coalesce("display", "item").alias("feature"),
        F.col("top").cast("long").alias("n"),
        F.col("answered").cast("long").alias("base"),
        F.coalesce(round_half_even(percent("top", "answered"), 2), F.lit(0.0)).alias("pct"),
        "column_no",
    )


def ordinal_summaries(
    clean: DataFrame,
    questions: DataFrame,
    by: Sequence[str],
    spec: Questionnaire = DEFAULT,
) -> DataFrame:
    """Mean, median and sample deviation of users' integer-truncated answers.

    One wide aggregate per wave over all single questions; ``median`` keeps a
    value-to-count map, so its buffer grows with distinct codes, not rows.
    """
    columns = spec.single_questions(clean.columns)

    def trunc(c: str) -> Column:
        v = F.col(c)
        return F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("double")

    aggs = [
        F.struct(
            F.count(trunc(c)).alias("n"),
            F.avg(trunc(c)).alias("mean"),
            F.median(trunc(c)).alias("median"),
            F.stddev_samp(trunc(c)).alias("std"),
        ).alias(c)
        for c in columns
    ]
    wide = users(clean, spec).groupBy(*by).agg(*aggs)
    long = wide.unpivot(list(by), columns, "var", "s")
    ordinal = questions.where(F.col("var_type") == "ORDINAL").select(
        F.col("var_name").alias("var")
    )
    return (
        long.join(ordinal.distinct(), "var", "left_semi")
        .where(F.col("s.n") > 0)
        .select(
            *by,
            "var",
            F.col("s.n").cast("long").alias("n"),
            F.col("s.mean").alias("mean"),
            F.col("s.median").cast("double").alias("median"),
            F.col("s.std").alias("std"),
        )
    )


def pooled_frequencies(per_wave: DataFrame) -> DataFrame:
    """Combine per-wave frequency tables into one table over all waves.

    ``waves`` counts the waves whose table has the answer; shares and
    positions are recomputed on the pooled counts.
    """
    pooled = per_wave.groupBy("var", "answer").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("waves")
    )
    table = Window.partitionBy("var")
    with_base = pooled.withColumn("base", F.sum("n").over(table).cast("long"))
    return with_base.select(
        "var",
        "answer",
        "n",
        "base",
        round_half_even(percent("n", "base"), 2).alias("pct"),
        F.row_number()
        .over(table.orderBy(F.desc("n"), F.asc("answer")))
        .cast("int")
        .alias("position"),
        "waves",
    )


def approx_item_quantiles(
    clean: DataFrame, columns: Sequence[str], by: Sequence[str], spec: Questionnaire = DEFAULT,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quartiles per wave and item over users' answers.

    ``percentile_approx`` keeps a bounded summary per group, so a wave holding
    a large share of all rows costs no more memory than a small one; its rank
    error is at most n / accuracy.
    """
    aggs = [
        F.struct(
            F.count(c).alias("n"),
            F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias("q"),
        ).alias(c)
        for c in columns
    ]
    wide = users(clean, spec).groupBy(*by).agg(*aggs)
    long = wide.unpivot(list(by), list(columns), "var", "s")
    return long.where(F.col("s.n") > 0).select(
        *by,
        "var",
        F.col("s.n").cast("long").alias("n"),
        F.get(F.col("s.q"), 0).alias("q1"),
        F.get(F.col("s.q"), 1).alias("q2"),
        F.get(F.col("s.q"), 2).alias("q3"),
    )


__all__ = [
    "value_counts",
    "frequencies",
    "single_questions",
    "full_scale_distribution",
    "item_tallies",
    "multi_response_tables",
    "merged_multi_response",
    "percent_of_cases",
    "top_box_scores",
    "ordinal_summaries",
    "pooled_frequencies",
    "approx_item_quantiles",
]
