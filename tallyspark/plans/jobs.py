"""Ready-to-run analyses over a folder of survey tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``export_rows.parquet``, ``var_codebook.parquet``, ...) and returns a lazy
DataFrame.  Jobs whose purpose includes writing a result (the typed responses
table, the report files) write it below the session's shared checkpoint
folder and return the written rows read back, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import quality, ranks, respondents, segments, significance, tabulate
from tallyspark.plans import reports
from tallyspark.session import materialize, new_output_dir
from tallyspark.sources import codebooks, exports, files
from tallyspark.sources.tables import Survey
from tallyspark.spec import DEFAULT, Questionnaire

WAVE = ["survey_code"]
POOLED: list[str] = []


# ---------------------------------------------------------------- ingest


def clean_responses(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Write the typed responses table and return it."""
    s = Survey(spark, folder, spec)
    path = files.write_parquet(s.whole, new_output_dir(spark, "responses"))
    return spark.read.parquet(path)


def typed_once(s: Survey) -> Survey:
    """The same survey, its typed answers written once for several analyses."""
    if s.spec.responses_path:
        return s
    answers = exports.without_copies(s.landed.drop(*s.spec.text_columns))
    path = files.write_parquet(answers, new_output_dir(s.spark, "typed"))
    return Survey(s.spark, s.folder, replace(s.spec, responses_path=path))


def responses_from_text(spark: SparkSession, folders: Mapping[str, str], spec: Questionnaire = DEFAULT) -> DataFrame:
    """Write the typed responses table of exports delivered as text, a folder for each encoding."""
    typed = exports.without_copies(exports.landed_answers(exports.read_text_exports(spark, folders), spec))
    return spark.read.parquet(files.write_parquet(typed, new_output_dir(spark, "responses")))


def long_answers(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Every numeric answer cell as one row, missing cells included."""
    s = Survey(spark, folder, spec)
    return exports.long_answers(s.clean, spec)


def cell_quarantine(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Write the answer cells that fail to parse to a quarantine table."""
    s = Survey(spark, folder, spec)
    bad = exports.cell_quarantine(s.export_rows, spec)
    path = files.write_parquet(bad, new_output_dir(spark, "quarantine"))
    return spark.read.parquet(path)


def export_quality(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Per export file: data rows, landings, rows lacking a screener, bad cells."""
    s = Survey(spark, folder, spec)
    return exports.export_quality(s.export_rows, s.export_files, spec)


# ---------------------------------------------------------------- codebooks


def variable_catalogue(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """One label, type and questionnaire position per variable."""
    return Survey(spark, folder, spec).variables


def value_catalogue(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """One meaning per variable and numeric answer code."""
    return Survey(spark, folder, spec).values


def single_question_list(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Catalogued categorical single questions and their base rule."""
    return codebooks.single_question_list(Survey(spark, folder, spec).variables, spec)


def item_display_names(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Display name of every numeric answer column."""
    s = Survey(spark, folder, spec)
    return s.display.select("var_name", "label", "stripped", "display")


def codebook_conflicts(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Codebook entries defined on more than one line."""
    s = Survey(spark, folder, spec)
    return codebooks.codebook_conflicts(s.var_codebook, s.value_codebook)


def codebook_coverage(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Catalogued variables against exported answer columns."""
    s = Survey(spark, folder, spec)
    return codebooks.codebook_coverage(spark, s.columns, s.var_codebook, spec)


# ---------------------------------------------------------------- respondents


def cohort_sizes(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Answers per wave and screener cohort."""
    return respondents.cohort_sizes(Survey(spark, folder, spec).clean, WAVE, spec)


def latest_submission(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """One answer row per respondent and wave: the latest submission."""
    s = Survey(spark, folder, spec)
    return respondents.latest_submission(s.clean, s.landed)


def resubmission_changes(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Answers changed between a respondent's first and latest submission."""
    return respondents.resubmission_changes(Survey(spark, folder, spec).clean, spec)


def approx_respondent_counts(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Sketch-based distinct respondents per wave and cohort."""
    return respondents.approx_respondent_counts(Survey(spark, folder, spec).clean, spec)


def late_submissions(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Answers submitted outside their wave's field period."""
    s = Survey(spark, folder, spec)
    if spec.responses_path:
        return respondents.late_submissions(s.clean, s.survey_waves)
    # Copies of a row are equal, so the few late ones are found before copies are dropped.
    rows = s.export_rows.where(F.col("row_no") > 1)
    return respondents.late_submissions(rows, s.survey_waves).dropDuplicates(exports.KEY)


def late_share_by_wave(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Share of late answers per wave and export month."""
    s = Survey(spark, folder, spec)
    return respondents.late_share_by_month(s.clean, s.export_files, s.survey_waves)


def wave_summary(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """One overview row per survey wave."""
    s = Survey(spark, folder, spec)
    return respondents.wave_summary(s.export_rows, s.clean, s.survey_waves, spec)


# ---------------------------------------------------------------- quality


def routing_violations(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Answers to questions the respondent's cohort was not asked."""
    return quality.routing_violations(Survey(spark, folder, spec).clean, spec)


def missing_answer_rates(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Share of each variable's routed base with a missing answer."""
    return quality.missing_answer_rates(Survey(spark, folder, spec).clean, spec)


def decoded_answers(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Every non-null single-question answer with its label."""
    s = Survey(spark, folder, spec)
    return quality.decoded_answers(exports.long_answers(s.clean, spec), s.values)


def unmapped_codes(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Observed codes that the value codebook does not label."""
    s = Survey(spark, folder, spec)
    return quality.unmapped_codes(exports.long_answers(s.clean, spec), s.values)


# ---------------------------------------------------------------- descriptives


def _frequencies(s: Survey, clean: DataFrame, by: list[str]) -> DataFrame:
    questions = tabulate.single_questions(s.variables, s.columns, s.spec)
    counts = tabulate.value_counts(clean, s.spec.single_questions(s.columns), by, s.spec)
    return tabulate.frequencies(counts, questions, s.values, s.label_aliases, by, s.spec)


def single_question_frequencies(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Frequency table of every single question per wave on its routed base."""
    s = Survey(spark, folder, spec)
    return _frequencies(s, s.clean, WAVE)


def deduplicated_frequencies(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Frequency tables counting each respondent once per wave."""
    s = Survey(spark, folder, spec)
    # The row picked per respondent travels whole through the aggregate, where
    # Catalyst cannot prune it, so only the columns the tables read go in.
    read = [*spec.meta_columns, *dict.fromkeys([spec.screener, *spec.single_questions(s.columns)])]
    latest = respondents.latest_submission(s.clean.select(*read), s.landed.select(*read))
    return _frequencies(s, latest, WAVE)


def category_share_by_wave(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Answer distributions pooled over all waves, with the number of waves."""
    s = Survey(spark, folder, spec)
    return tabulate.pooled_frequencies(_frequencies(s, s.clean, WAVE))


def ordinal_summaries(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Mean, median and deviation of ordinal single questions among users."""
    s = Survey(spark, folder, spec)
    questions = tabulate.single_questions(s.variables, s.columns, spec)
    return tabulate.ordinal_summaries(s.clean, questions, WAVE, spec)


def _full_scale(s: Survey) -> DataFrame:
    freq = materialize(_frequencies(s, s.clean, WAVE))
    return tabulate.full_scale_distribution(freq, s.category_order, WAVE)


def full_scale_distribution(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Frequency tables conformed to the listed categories."""
    return _full_scale(Survey(spark, folder, spec))


def annotated_distribution(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Chart-ready scale distributions with legend and annotation text."""
    return reports.annotated_distribution(_full_scale(Survey(spark, folder, spec)))


def _battery_items(s: Survey, batteries) -> list[str]:
    return [c for b in batteries for c in s.spec.items(s.columns, b)]


def _tallies(s: Survey, batteries, by: list[str]) -> DataFrame:
    return tabulate.item_tallies(s.clean, _battery_items(s, batteries), by, s.spec)


def _multi(s: Survey, batteries, by: list[str]) -> DataFrame:
    return tabulate.multi_response_tables(_tallies(s, batteries, by), s.display, batteries, by, s.spec)


def multi_response_tables(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Ticks per option and share of all ticks, per wave and battery."""
    s = Survey(spark, folder, spec)
    batteries = [b for b in spec.batteries if b != spec.rating_battery]
    return _multi(s, batteries, WAVE)


def _merged(s: Survey, multi: DataFrame) -> DataFrame:
    return tabulate.merged_multi_response(
        multi, s.display, s.label_aliases, s.category_order, s.spec.merged_batteries, WAVE, s.spec
    )


def merged_multi_response(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Multi-response tables with equal labels summed and other options pooled."""
    s = Survey(spark, folder, spec)
    return _merged(s, materialize(_multi(s, list(spec.merged_batteries), WAVE)))


def describe_survey(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """The full descriptive report, written as one CSV per wave and variable."""
    s = typed_once(Survey(spark, folder, spec))
    singles = _frequencies(s, s.clean, WAVE)
    multi = materialize(_multi(s, [*spec.report_batteries, *spec.merged_batteries], WAVE))
    report = reports.describe_survey(
        singles,
        multi.where(F.col("battery").isin(list(spec.report_batteries))),
        _merged(s, multi),
    )
    # The report holds a few rows per answer option, so gathering each
    # (wave, variable) table into one task writes one file per table.
    by_table = report.repartition("survey_code", "var")
    path = files.write_csv(by_table, new_output_dir(spark, "describe_survey"), ["survey_code", "var"])
    schema = "kind string, answer string, n long, base long, pct double, position int, survey_code string, var string"
    back = files.read_csv(spark, path, schema)
    return back.select("survey_code", "kind", "var", "answer", "n", "base", "pct", "position")


def percent_of_cases(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Share of users ticking each priority and fulfilment item."""
    s = Survey(spark, folder, spec)
    batteries = [spec.priority_battery, spec.fulfilment_battery]
    return tabulate.percent_of_cases(_tallies(s, batteries, WAVE), s.display, batteries, WAVE, spec)


def _top_box(s: Survey, by: list[str]) -> DataFrame:
    b = s.spec.rating_battery
    return tabulate.top_box_scores(_tallies(s, [b], by), s.display, b, by, s.spec)


def top_box_scores(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Users' top-two-box share of each rating item, per wave."""
    return _top_box(Survey(spark, folder, spec), WAVE).drop("column_no")


# ---------------------------------------------------------------- comparison


def _comparison(s: Survey, by: list[str]) -> DataFrame:
    spec = s.spec
    batteries = [spec.rating_battery, spec.priority_battery, spec.fulfilment_battery]
    tallies = materialize(_tallies(s, batteries, by))
    top = tabulate.top_box_scores(tallies, s.display, spec.rating_battery, by, spec)
    cases = tabulate.percent_of_cases(
        tallies, s.display, [spec.priority_battery, spec.fulfilment_battery], by, spec
    )
    priority = cases.where(F.col("battery") == spec.priority_battery)
    fulfilment = cases.where(F.col("battery") == spec.fulfilment_battery)
    return reports.feature_comparison(top, priority, fulfilment, by)


def feature_comparison(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Per wave and feature: top-box, priority and fulfilment; written as CSV."""
    s = Survey(spark, folder, spec)
    table = _comparison(s, WAVE)
    path = files.write_csv(table, new_output_dir(spark, "feature_comparison"), bom=True)
    schema = (
        "survey_code string, feature string, top_box_pct double, priority_pct double, "
        "fulfilled_pct double, gap double, position int"
    )
    return files.read_csv(spark, path, schema)


def pooled_feature_comparison(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Feature comparison with all waves pooled into one cohort."""
    return _comparison(Survey(spark, folder, spec), POOLED)


def gap_ranking(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Features per wave ranked by priority minus fulfilment."""
    return reports.gap_ranking(_comparison(Survey(spark, folder, spec), WAVE), WAVE)


def wave_trend_top_box(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Top-box scores across waves in field-period order, with the change."""
    s = Survey(spark, folder, spec)
    return reports.wave_trend(_top_box(s, WAVE), s.survey_waves)


# ---------------------------------------------------------------- segments


def _labelled_segments(s: Survey, by: list[str]) -> DataFrame:
    spec = s.spec
    rating = spec.items(s.columns, spec.rating_battery)
    ticks = spec.items(s.columns, spec.fulfilment_battery)
    tallies = segments.segment_tallies(s.clean, rating, ticks, by, spec)
    return materialize(segments.level_labels(tallies, s.values, by))


def top_box_by_segment(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Top-two-box share per segment level and rating item, per wave."""
    s = Survey(spark, folder, spec)
    return segments.top_box_by_segment(_labelled_segments(s, WAVE), spec.rating_battery, WAVE)


def selection_rate_by_segment(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Share of each level's users ticking each fulfilment item, per wave."""
    s = Survey(spark, folder, spec)
    return segments.selection_rate_by_segment(
        _labelled_segments(s, WAVE), spec.fulfilment_battery, WAVE
    )


def _profile(s: Survey) -> DataFrame:
    labelled = _labelled_segments(s, WAVE)
    top = segments.top_box_by_segment(labelled, s.spec.rating_battery, WAVE)
    sel = segments.selection_rate_by_segment(labelled, s.spec.fulfilment_battery, WAVE)
    return segments.segment_profile(top, sel, s.display, WAVE)


def segment_profile(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Two rows per wave, segment level and feature: top-box and fulfilment."""
    return _profile(Survey(spark, folder, spec))


def segment_matrix(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Feature-by-level grid of each profile metric, holes filled with zero."""
    s = Survey(spark, folder, spec)
    return segments.segment_matrix(_profile(s), s.category_order, WAVE)


# ---------------------------------------------------------------- correlation


def _rank_columns(s: Survey) -> list[str]:
    return [*s.spec.items(s.columns, s.spec.rating_battery), s.spec.satisfaction_var]


def _spearman_pair(s: Survey, by: list[str]) -> DataFrame:
    x, y = s.spec.frequency_var, s.spec.satisfaction_var
    return ranks.spearman_pair(s.clean, x, y, by)


def spearman_pair(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Spearman rho of usage frequency and satisfaction per wave, with summary."""
    s = Survey(spark, folder, spec)
    x, y = spec.frequency_var, spec.satisfaction_var
    pair = reports.spearman_summary(_spearman_pair(s, WAVE), x, y)
    path = files.write_parquet(pair, new_output_dir(spark, "spearman_pair"))
    back = spark.read.parquet(path)
    files.write_text_lines(back, "summary", new_output_dir(spark, "spearman_summary"), WAVE)
    return back.select("survey_code", "var_x", "var_y", "n", "rho", "summary")


def pooled_spearman_pair(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Spearman rho of usage frequency and satisfaction over all waves; one row, also without any pair."""
    names = {"var_x": F.lit(spec.frequency_var), "var_y": F.lit(spec.satisfaction_var)}
    found = _spearman_pair(Survey(spark, folder, spec), POOLED)
    asked = spark.range(1).select(*(c.alias(name) for name, c in names.items()))
    return asked.join(found, list(names), "left").select(*names, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "rho")


def _matrix(s: Survey) -> DataFrame:
    return ranks.spearman_matrix(s.clean, _rank_columns(s), WAVE)


def spearman_matrix(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Spearman matrix of the rating items and satisfaction, per wave."""
    return _matrix(Survey(spark, folder, spec))


def labelled_correlations(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Spearman matrix with display names; written as one matrix CSV per wave."""
    s = Survey(spark, folder, spec)
    labelled = reports.labelled_correlations(_matrix(s), s.display)
    path = files.write_parquet(labelled, new_output_dir(spark, "labelled_correlations"))
    back = spark.read.parquet(path)
    columns = _rank_columns(s)
    names = reports.distinct_names({r["var_name"]: r["display"] for r in s.display.where(F.col("var_name").isin(columns)).collect()})
    wide = files.to_matrix(back, "var_x", "var_y", "rho", columns, WAVE).replace(names, subset="var_x")
    header = [*WAVE, "name_x", *(names[c] for c in columns)]
    files.write_csv(wide.toDF(*header), new_output_dir(spark, "correlation_matrix"), WAVE)
    return back


def item_midranks(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Midrank and tie term of every observed rating and satisfaction value."""
    s = Survey(spark, folder, spec)
    cols = _rank_columns(s)
    from tallyspark.sources.exports import users

    long = users(s.clean, spec).select("survey_code", *cols).unpivot(WAVE, cols, "var", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("survey_code", "var", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return ranks.midranks(counts, ["survey_code", "var"], "value")


def approx_item_quantiles(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Approximate quartiles of rating items and satisfaction among users."""
    s = Survey(spark, folder, spec)
    return tabulate.approx_item_quantiles(s.clean, _rank_columns(s), WAVE, spec)


# ---------------------------------------------------------------- significance


class SegmentTests:
    """The segment tests of one survey, all computed from a single table of counts."""

    def __init__(self, s: Survey, by: list[str]):
        spec = s.spec
        self.by = by
        rating = spec.items(s.columns, spec.rating_battery)
        ticks = spec.items(s.columns, spec.fulfilment_battery)
        counts = materialize(significance.answer_counts(s.clean, rating, ticks, by, spec))
        sizes = significance.level_sizes(counts, rating[0], by)
        self.stats = significance.level_stats(sizes, by)
        self.counts = significance.rank_counts(counts, by)
        self.ticks = significance.tick_counts(counts, by)

    def mann_whitney(self) -> DataFrame:
        return significance.mann_whitney(self.counts, self.stats, self.by)

    def kruskal_wallis(self) -> DataFrame:
        return significance.kruskal_wallis(self.counts, self.stats, self.by)

    def chi_square(self) -> DataFrame:
        return significance.chi_square(self.ticks, self.by)

    def all(self) -> DataFrame:
        return significance.segment_tests(
            self.mann_whitney(), self.kruskal_wallis(), self.chi_square(), self.by
        )


def mann_whitney(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Mann-Whitney U of each rating item across two-level segments, per wave."""
    return SegmentTests(Survey(spark, folder, spec), WAVE).mann_whitney()


def kruskal_wallis(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Kruskal-Wallis H of each rating item across segment levels, per wave."""
    return SegmentTests(Survey(spark, folder, spec), WAVE).kruskal_wallis()


def chi_square(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Chi-square of segment level by fulfilment tick, per wave."""
    return SegmentTests(Survey(spark, folder, spec), WAVE).chi_square()


def segment_crosstab(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Level by ticked counts per segment and fulfilment item, per wave."""
    return SegmentTests(Survey(spark, folder, spec), WAVE).ticks


def segment_levels(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Levels of each segment per wave: size and order of first appearance."""
    s = Survey(spark, folder, spec)
    return _segments_first_seen(s, WAVE)


def _segments_first_seen(s: Survey, by: list[str]) -> DataFrame:
    from pyspark.sql import Window

    from tallyspark.sources.exports import users

    segs = list(s.spec.segments)
    stacked = users(s.clean, s.spec).select(*by, "export_file", "row_no", *segs).unpivot(
        [*by, "export_file", "row_no"], segs, "segment", "level"
    )
    # First one row per file, from counters of fixed width: a smallest (file, row) over
    # the answers themselves would sort them all.
    per_file = stacked.groupBy(*by, "segment", "level", "export_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_no").alias("row_no")
    )
    levels = per_file.groupBy(*by, "segment", "level").agg(
        F.sum("n").cast("long").alias("n"),
        F.min(F.struct("export_file", "row_no")).alias("first_seen"),
    )
    part = Window.partitionBy(*by, "segment")
    return levels.select(
        *by,
        "segment",
        "level",
        "n",
        F.row_number().over(part.orderBy("first_seen")).cast("int").alias("order"),
        F.count(F.lit(1)).over(part).cast("int").alias("levels"),
    )


def segment_tests(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Every segment tested against every rating and fulfilment item; written."""
    tests = SegmentTests(Survey(spark, folder, spec), WAVE).all()
    path = files.write_csv(tests, new_output_dir(spark, "segment_tests"), bom=True)
    schema = (
        "survey_code string, segment string, item string, test string, stat double, "
        "p_value double, effect_r double, effect_eta2 double, cramers_v double"
    )
    return files.read_csv(spark, path, schema)


def pooled_segment_tests(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Segment tests over all waves as one sample."""
    return SegmentTests(Survey(spark, folder, spec), POOLED).all()


def effect_matrix(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Item by segment effect sizes, a test that did not run shown as zero."""
    tests = materialize(SegmentTests(Survey(spark, folder, spec), WAVE).all())
    return significance.effect_matrix(tests, WAVE)


def p_value_matrix(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Item by segment p-values, missing where a test did not run."""
    tests = materialize(SegmentTests(Survey(spark, folder, spec), WAVE).all())
    return significance.p_value_matrix(tests, WAVE)


def wave_difference_tests(spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
    """Kruskal-Wallis of satisfaction with the survey waves as groups."""
    s = Survey(spark, folder, spec)
    return significance.wave_difference(s.clean, spec.satisfaction_var, spec)
