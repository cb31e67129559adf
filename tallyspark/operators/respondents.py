"""Respondents: cohorts, one row per person, resubmissions, wave overviews.

Picking one row per respondent is an aggregate, not a window: ``max`` over a
struct whose leading fields are the ordering keys is combined map-side, so a
respondent reference shared by a large share of all rows never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.cells import percent, respondent_key, round_half_even
from tallyspark.session import materialize
from tallyspark.sources.exports import cohort_of, users
from tallyspark.spec import DEFAULT, NO_COHORT, NON_USER, USER, Questionnaire

COHORTS = (USER, NON_USER, NO_COHORT)


def cohort_sizes(clean: DataFrame, by: Sequence[str] = ("survey_code",), spec=DEFAULT):
    """Answers per wave and cohort, every cohort present (0 when empty).

    pct is 100 * n / all answers of the wave, two places, half to even.
    """
    cohort = cohort_of(spec)
    wide = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(cohort == c).alias(c) for c in COHORTS],
    )
    long = wide.unpivot([*by, "total"], list(COHORTS), "cohort", "n")
    return long.select(
        *by,
        "cohort",
        F.col("n").cast("long").alias("n"),
        round_half_even(F.try_divide(F.col("n") * 100.0, F.col("total")), 2).alias("pct"),
    )


def keyed_answers(clean: DataFrame) -> DataFrame:
    """Answers that carry a respondent reference, with the normalised key."""
    return clean.where(F.col("respondent_ref").isNotNull()).withColumn(
        "respondent_key", respondent_key("respondent_ref")
    )


def _order_struct(*payload) -> F.Column:
    # Later submission wins; a missing time counts as earliest (structs order
    # null fields first); ties go to the larger file, then the larger row.
    return F.struct(
        F.col("submitted_at").alias("_t"),
        F.col("export_file").alias("_f"),
        F.col("row_no").alias("_r"),
        *payload,
    )


def latest_submission(clean: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """One answer row per (survey_code, respondent key): the latest one.

    ``landed`` has the same answers, but may repeat rows that landed again.  Copies are equal,
    so the latest row can be picked from it directly: whole answers are then shuffled once
    instead of twice, and only their keys are taken from ``clean``, to count submissions.
    """
    cols = clean.columns
    payload = F.struct(*[F.col(c) for c in cols]).alias("row")
    key = ["survey_code", "respondent_key"]
    rows = keyed_answers(clean if landed is None else landed)
    answers = rows.select(*key, _order_struct(payload).alias("w"), F.lit(int(landed is None)).alias("n"))
    if landed is not None:
        counted = keyed_answers(clean).select(*key, F.lit(1).alias("n"))
        answers = answers.unionByName(counted, allowMissingColumns=True)
    picked = answers.groupBy(*key).agg(F.max("w").alias("w"), F.sum("n").alias("submissions"))
    return picked.select(
        *[F.col(f"w.row.{c}").alias(c) for c in cols],
        "respondent_key",
        F.col("submissions").cast("long").alias("submissions"),
    )


def transitions(latest: DataFrame, waves: DataFrame, item: str) -> DataFrame:
    """How often an answer moved from one value to another between a respondent's waves.

    `latest` has one row per respondent and wave; waves follow each other by the
    start of their field period.
    """
    placed = latest.where(F.col(item).isNotNull()).join(waves.select("survey_code", "field_start"), "survey_code")
    order = Window.partitionBy("respondent_key").orderBy("field_start", "survey_code")
    moves = placed.select(F.col(item).alias("from_value"), F.lead(item).over(order).alias("to_value"))
    counts = moves.where(F.col("to_value").isNotNull()).groupBy("from_value", "to_value").agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    base = F.sum("n").over(Window.partitionBy("from_value"))
    return counts.withColumn("base", base.cast("long")).withColumn("pct", F.col("n") / F.col("base") * 100.0)


def resubmission_changes(clean: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Changed numeric answers between a respondent's first and latest row.

    Only (wave, key) groups with two or more submissions are listed; null
    against non-null counts as a change.
    """
    numeric = spec.numeric_columns(clean.columns)
    keyed = keyed_answers(clean)
    values = F.struct(*[F.col(c) for c in numeric]).alias("v")
    picked = keyed.groupBy("survey_code", "respondent_key").agg(
        F.min(_order_struct(values)).alias("first"),
        F.max(_order_struct(values)).alias("latest"),
        F.count(F.lit(1)).alias("submissions"),
    )
    changed = sum(
        (
            (~F.col(f"first.v.{c}").eqNullSafe(F.col(f"latest.v.{c}"))).cast("long")
            for c in numeric
        ),
        F.lit(0).cast("long"),
    )
    return picked.where(F.col("submissions") >= 2).select(
        "survey_code",
        "respondent_key",
        F.col("submissions").cast("long").alias("submissions"),
        changed.alias("changed"),
    )


def approx_respondent_counts(clean: DataFrame, spec: Questionnaire = DEFAULT, lg_k: int = 14):
    """Estimated distinct respondents per wave and cohort.

    A DataSketches HLL sketch per group (``lg_k`` 14: about 0.8 % standard
    error) is merged map-side, so memory per group is fixed whatever the
    wave's size.  While a group holds few distinct keys the sketch stores
    them as coupons, so small counts come out exact.
    """
    keyed = keyed_answers(clean).withColumn("cohort", cohort_of(spec))
    return keyed.groupBy("survey_code", "cohort").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("respondent_key", lg_k))
        .cast("long")
        .alias("respondents")
    )


def late_flags(clean: DataFrame, survey_waves: DataFrame) -> DataFrame:
    """Answers joined to their wave's field period with an early/after flag."""
    waves = survey_waves.select("survey_code", "field_start", "field_end")
    joined = clean.join(waves, "survey_code", "inner")
    ts = F.col("submitted_at")
    return joined.withColumn(
        "side",
        F.when(ts < F.col("field_start"), F.lit("early")).when(
            ts > F.col("field_end"), F.lit("after")
        ),
    )


def late_submissions(clean: DataFrame, survey_waves: DataFrame) -> DataFrame:
    """Answers submitted before or after their wave's field period."""
    flagged = late_flags(
        clean.select("export_file", "row_no", "survey_code", "respondent_ref", "submitted_at"),
        survey_waves,
    ).where(F.col("side").isNotNull())
    micros_per_day = 86_400_000_000
    gap = F.when(
        F.col("side") == "early",
        F.unix_micros("field_start") - F.unix_micros("submitted_at"),
    ).otherwise(F.unix_micros("submitted_at") - F.unix_micros("field_end"))
    return flagged.select(
        "export_file",
        "row_no",
        "survey_code",
        "respondent_ref",
        "submitted_at",
        "side",
        F.floor(gap / F.lit(micros_per_day)).cast("long").alias("days_outside"),
    )


def late_share_by_month(
    clean: DataFrame, export_files: DataFrame, survey_waves: DataFrame
) -> DataFrame:
    """Share of late answers per wave and UTC month of the export.

    Answers are flagged against the small wave table and counted per export
    file before they meet the file table, which grows with the data: the
    join then sees one row per file and wave, so a file holding a large
    share of all answers cannot overload one join task.
    """
    waves = survey_waves.select("survey_code", "field_start", "field_end")
    flagged = clean.select("export_file", "survey_code", "submitted_at").join(
        waves, "survey_code", "left"
    )
    ts = F.col("submitted_at")
    late = (ts < F.col("field_start")) | (ts > F.col("field_end"))
    per_file = flagged.groupBy("export_file", "survey_code").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.coalesce(late, F.lit(False))).alias("late")
    )
    files = export_files.select(
        "export_file",
        F.trunc(F.to_date(F.to_utc_timestamp("exported_at", F.current_timezone())), "month").alias(
            "month"
        ),
    )
    out = (
        per_file.join(files, "export_file", "inner")
        .groupBy("survey_code", "month")
        .agg(F.sum("answers").alias("answers"), F.sum("late").alias("late"))
    )
    return out.select(
        "survey_code",
        "month",
        F.col("answers").cast("long"),
        F.col("late").cast("long"),
        round_half_even(percent("late", "answers"), 2).alias("pct"),
    )


def wave_summary(
    export_rows: DataFrame, clean: DataFrame, survey_waves: DataFrame, spec: Questionnaire = DEFAULT
) -> DataFrame:
    """One overview row per wave listed or answered."""
    exports = export_rows.groupBy("survey_code").agg(
        F.count_distinct("export_file").cast("long").alias("exports")
    )
    waves = survey_waves.select("survey_code", "title", "field_start", "field_end")
    answers = clean.select("survey_code", "submitted_at", "respondent_ref", spec.screener).join(
        waves.select("survey_code", "field_start", "field_end"), "survey_code", "left"
    )
    ts = F.col("submitted_at")
    late = (ts < F.col("field_start")) | (ts > F.col("field_end"))
    s = F.col(spec.screener)
    counts = answers.groupBy("survey_code").agg(
        F.count(F.lit(1)).cast("long").alias("answers"),
        F.count_if(s == spec.user_code).cast("long").alias("users"),
        F.count_if(s == spec.non_user_code).cast("long").alias("non_users"),
        F.count_distinct(respondent_key("respondent_ref")).cast("long").alias("respondents"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("long").alias("late"),
    )
    joined = waves.join(counts, "survey_code", "full").join(exports, "survey_code", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "survey_code",
        "title",
        "field_start",
        "field_end",
        F.coalesce("exports", zero).alias("exports"),
        F.coalesce("answers", zero).alias("answers"),
        F.coalesce("users", zero).alias("users"),
        F.coalesce("non_users", zero).alias("non_users"),
        F.coalesce("respondents", zero).alias("respondents"),
        F.coalesce("late", zero).alias("late"),
    )


def _utc_day(time: str) -> F.Column:
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def fieldwork_progress(answers: DataFrame, survey_waves: DataFrame) -> DataFrame:
    """People reached per wave and day of its field period, new and in all.

    A person counts on the day of their first submission.  Copies of a row change nothing, so
    ``answers`` may hold them.
    """
    timed = keyed_answers(answers).where(F.col("submitted_at").isNotNull() & F.col("respondent_key").isNotNull())
    people = timed.groupBy("survey_code", "respondent_key").agg(F.min("submitted_at").alias("first"))
    days = people.groupBy("survey_code", _utc_day("first").alias("day")).agg(F.count("*").alias("new_people"))
    period = F.posexplode(F.sequence(_utc_day("field_start"), _utc_day("field_end"))).alias("nth", "day")
    asked = survey_waves.where("field_start <= field_end").select("survey_code", period)
    # Days outside of the field period stay until the running total is made.
    every = asked.join(days, ["survey_code", "day"], "full").withColumn("new_people", F.coalesce("new_people", F.lit(0)))
    so_far = F.sum("new_people").over(Window.partitionBy("survey_code").orderBy("day"))
    listed = every.withColumn("people", so_far).where("nth IS NOT NULL")
    return listed.select("survey_code", "day", (F.col("nth") + 1).cast("int").alias("day_no"), "new_people", "people")


def mean_change(clean: DataFrame, survey_waves: DataFrame, item: str, traits: Sequence[str], spec: Questionnaire = DEFAULT) -> DataFrame:
    """Change of users' mean answer from wave to wave, split into changed opinions and changed people.

    Groups share their ``traits``; a group that only one of the two waves has keeps its mean.
    """
    known = users(clean, spec).where(F.col(item).between(1, 5)).join(survey_waves.select("survey_code", "field_start"), "survey_code")
    groups = [F.when(F.col(c).between(1, 5), F.col(c)).alias(c) for c in traits]
    counts = known.groupBy("survey_code", "field_start", *groups).agg(F.count("*").alias("n"), F.sum(item).alias("total"))
    counts = materialize(counts.withColumn("wave", F.dense_rank().over(Window.orderBy("field_start", "survey_code"))))
    waves = counts.groupBy("wave", "survey_code").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"))
    shares = counts.join(waves.select("wave", F.col("n").alias("all_n")), "wave").select(
        "wave", *traits, (F.col("n") / F.col("all_n")).alias("s"), (F.col("total") / F.col("n")).alias("m")
    )
    # Each group counts for its own wave and as the earlier side of the next.
    side = F.explode(F.array(F.struct("wave", F.lit(2).alias("at")), F.struct((F.col("wave") + 1).alias("wave"), F.lit(1).alias("at"))))
    sides = shares.select(side.alias("side"), *traits, "s", "m").select("side.*", *traits, "s", "m")

    def of(name: str, at: int) -> F.Column:
        return F.max(F.when(F.col("at") == at, F.col(name)))

    both = sides.groupBy("wave", *traits).agg(
        F.coalesce(of("s", 1), F.lit(0.0)).alias("s1"), F.coalesce(of("s", 2), F.lit(0.0)).alias("s2"),
        F.coalesce(of("m", 1), of("m", 2)).alias("m1"), F.coalesce(of("m", 2), of("m", 1)).alias("m2"),
    )
    effects = both.groupBy("wave").agg(
        F.sum((F.col("s2") - F.col("s1")) * (F.col("m1") + F.col("m2")) / 2).alias("mix_effect"),
        F.sum((F.col("m2") - F.col("m1")) * (F.col("s1") + F.col("s2")) / 2).alias("opinion_effect"),
    )
    before = waves.select((F.col("wave") + 1).alias("wave"), F.col("survey_code").alias("previous_code"), F.col("mean").alias("previous_mean"))
    change = (F.col("mean") - F.col("previous_mean")).alias("change")
    return waves.join(before, "wave").join(effects, "wave").select(
        "survey_code", "previous_code", "n", "mean", "previous_mean", change, "mix_effect", "opinion_effect"
    )
