"""Analyses over the whole year, and the complete report of every wave.

Like the jobs in :mod:`tallyspark.plans.jobs`, each takes a session and the
folder of tables.  The codes -9 (no answer) and 7 (don't know) count as missing here.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import groups, imputation, interviews, models, open_answers, release, respondents, significance, weighting
from tallyspark.plans import jobs
from tallyspark.session import materialize, new_output_dir
from tallyspark.sources import files
from tallyspark.sources.tables import Survey
from tallyspark.spec import DEFAULT, NON_USER

WAVE = ["survey_code"]
VALID = replace(DEFAULT, missing_codes=(-9.0, 7.0))
#: Age and gender: their mix over the year is kept when waves are balanced.
MIX = ("A601", "A602")


def _with_feature(table: DataFrame, item: str, s: Survey) -> DataFrame:
    names = s.display.select(F.col("var_name").alias(item), F.col("display").alias("feature"))
    return table.join(names, item, "left")


def answer_weights(spark: SparkSession, folder: str) -> DataFrame:
    """A weight per answer that lets every wave count equally and keeps the mix of age and gender."""
    return weighting.answer_weights(Survey(spark, folder, VALID).clean, MIX)


def balanced_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Importance and satisfaction over the year, each wave counting equally, with a margin of error."""
    s = Survey(spark, folder, VALID)
    items = [*VALID.items(s.columns, VALID.rating_battery), VALID.satisfaction_var]
    scores = _with_feature(weighting.weighted_scores(s.clean, items, MIX, VALID), "item", s)
    return scores.select("item", "feature", "n", "mean", "top_box_pct", "effective_n", "margin")


def corrected_segment_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Segment tests on valid answers, p-values corrected for the number of tests per wave."""
    tests = jobs.SegmentTests(Survey(spark, folder, replace(VALID, drop_missing_level=True)), WAVE)
    return significance.corrected_tests(tests.mann_whitney(), tests.kruskal_wallis(), tests.chi_square(), WAVE)


def significance_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Effect sizes and p-values of the segment tests: items down, segments across."""
    tests = materialize(jobs.SegmentTests(Survey(spark, folder), WAVE).all())
    return significance.significance_sheet(tests, sorted(DEFAULT.segments), WAVE)


def satisfaction_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which fulfilled features go along with satisfied users, the others held equal."""
    s = Survey(spark, folder, VALID)
    items = VALID.items(s.columns, VALID.fulfilment_battery)
    found = _with_feature(models.satisfaction_drivers(s.clean, items, VALID.satisfaction_var, VALID), "term", s)
    return found.select("term", "feature", "n", "estimate", "std_error", "odds_ratio")


def satisfaction_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How satisfaction moved between one wave and the next that a respondent took part in."""
    s = Survey(spark, folder, VALID)
    answers = s.clean.select(*VALID.meta_columns, VALID.satisfaction_var)
    return respondents.transitions(respondents.latest_submission(answers), s.survey_waves, VALID.satisfaction_var)


def scale_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the importance ratings measure one attitude, and which rating doesn't fit in."""
    s = Survey(spark, folder, VALID)
    return models.scale_reliability(s.clean, VALID.items(s.columns, VALID.rating_battery), VALID)


def need_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four types of users by what they find important; sizes and centres are written."""
    s = Survey(spark, folder)
    answers, groups = models.need_segments(s.clean, DEFAULT.items(s.columns, DEFAULT.rating_battery))
    files.write_parquet(groups, new_output_dir(spark, "need_segments"))
    return answers


def open_answer_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words that mark each wave's open answers most."""
    return open_answers.keywords(Survey(spark, folder).clean, DEFAULT.text_columns[0])


def complete_survey_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """All five analyses of every wave: their tables are written, their figures returned as one table.

    The exports are parsed once; every analysis reads the typed table.
    """
    typed = files.write_parquet(Survey(spark, folder).whole, new_output_dir(spark, "responses"))
    spec = replace(DEFAULT, responses_path=typed)
    s = Survey(spark, folder, spec)
    matrix = materialize(jobs.spearman_matrix(spark, folder, spec))
    columns = [*spec.items(s.columns, spec.rating_battery), spec.satisfaction_var]
    files.write_matrix(matrix, new_output_dir(spark, "correlation_matrix"), "var_x", "var_y", "rho", columns, WAVE)
    profile = materialize(jobs.segment_profile(spark, folder, spec))
    files.write_csv(profile.repartition("survey_code", "segment"), new_output_dir(spark, "segment_profile"), ["survey_code", "segment"])
    none = F.lit(None)

    def figures(table: DataFrame, analysis: str, subject: str, split: Column, position: Column = none, **measures: Column) -> DataFrame:
        each = F.array(*(F.struct(F.lit(k).alias("measure"), v.cast("double").alias("value")) for k, v in measures.items()))
        rows = table.select("survey_code", F.col(subject).alias("subject"), split.cast("string").alias("split"), position.cast("int").alias("position"), F.explode(each).alias("m"))
        return rows.select("survey_code", F.lit(analysis).alias("analysis"), "subject", "split", "m.measure", "position", "m.value")

    def own(*names: str) -> dict[str, Column]:
        return {name: F.col(name) for name in names}

    level = F.concat("segment", F.coalesce(F.concat(F.lit(": "), "level"), F.lit("")))
    tests = jobs.segment_tests(spark, folder, spec)
    parts = [
        figures(jobs.describe_survey(spark, folder, spec), "descriptives", "var", F.col("answer"), F.col("position"), **own("pct")),
        figures(jobs.feature_comparison(spark, folder, spec), "comparison", "feature", none, **own("top_box_pct", "priority_pct", "fulfilled_pct")),
        figures(matrix, "correlation", "var_x", F.col("var_y"), **own("rho")),
        figures(jobs.spearman_pair(spark, folder, spec), "correlation", "var_x", F.col("var_y"), **own("rho")),
        figures(profile.where("metric = 'top_box'"), "segments", "feature", level, **own("top_box_pct")),
        figures(profile.where("metric = 'fulfilled'"), "segments", "feature", level, **own("fulfilled_pct")),
        figures(tests, "tests", "item", F.col("segment"), **own("stat", "p_value"), effect=F.coalesce("effect_r", "effect_eta2", "cramers_v")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fieldwork_progress(spark: SparkSession, folder: str) -> DataFrame:
    """People that each wave has reached, day by day of its field period."""
    s = Survey(spark, folder)
    return respondents.fieldwork_progress(s.export_rows.where("row_no > 1"), s.survey_waves)


def satisfaction_change(spark: SparkSession, folder: str) -> DataFrame:
    """Whether satisfaction moved because opinions changed or because other people took part."""
    s = Survey(spark, folder)
    return respondents.mean_change(s.clean, s.survey_waves, DEFAULT.satisfaction_var, MIX)


def anonymised_release(spark: SparkSession, folder: str) -> DataFrame:
    """Write the year's answers for publication: one per person and wave, none alone by age and gender."""
    s = Survey(spark, folder)
    numeric = DEFAULT.numeric_columns(s.columns)
    latest = respondents.latest_submission(s.clean.drop(*DEFAULT.text_columns)).select("survey_code", *numeric)
    latest = spark.read.parquet(files.write_parquet(latest, new_output_dir(spark, "latest")))
    path = files.write_parquet(release.released(latest, MIX), new_output_dir(spark, "release"))
    return release.checked(spark.read.parquet(path), MIX)


def dissatisfied_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The user groups that most clearly are dissatisfied more often than everybody else."""
    s = Survey(spark, folder)
    traits = {c: range(1, 6) for c in DEFAULT.segments} | {c: [int(DEFAULT.tick_code)] for c in DEFAULT.items(s.columns, "A203")}
    return groups.standout_groups(s.clean, DEFAULT.satisfaction_var, traits)


def feature_reach(spark: SparkSession, folder: str) -> DataFrame:
    """For every number of features, the set that covers a top priority of the most users."""
    s = Survey(spark, folder)
    return groups.feature_reach(s.clean, DEFAULT.items(s.columns, DEFAULT.priority_battery), s.display)


def filled_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Importance ratings of all users who gave one, gaps filled with expected values."""
    s = Survey(spark, folder)
    return imputation.filled_ratings(s.clean, DEFAULT.items(s.columns, DEFAULT.rating_battery))


def suspicious_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's interview with signs that it was filled in carelessly or made up."""
    s = Survey(spark, folder)
    compared = [c for c in DEFAULT.numeric_columns(s.columns) if c != DEFAULT.screener and DEFAULT.asked_cohort(c) != NON_USER]
    return interviews.suspicious_interviews(s.clean, DEFAULT.items(s.columns, DEFAULT.rating_battery), compared)


def reuse_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every user is to turn away from the bot, including those who didn't say."""
    s = Survey(spark, folder)
    traits = [*DEFAULT.segments, DEFAULT.satisfaction_var]
    return models.reuse_risk(s.clean, traits, DEFAULT.items(s.columns, DEFAULT.rating_battery), DEFAULT.reuse_var)


def open_answer_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every open answer sorted into the listed reasons against use, or a new one."""
    s = Survey(spark, folder)
    battery = DEFAULT.items(s.columns, DEFAULT.reason_battery)
    reasons = s.display.where(F.col("var_name").isin(*battery)).select(
        F.col("var_name").alias("reason"), F.col("display").alias("name"), F.concat_ws(" ", "stripped", "display").alias("label")
    )
    # "Other" options are no reasons: they are what the open answer stands for.
    named = [r[0] for r in reasons.where(~F.lower("label").contains(DEFAULT.other_marker.lower())).select("reason").collect()]
    return open_answers.code_answers(s.clean, DEFAULT.text_columns[0], reasons, sorted(named))
