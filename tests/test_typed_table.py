"""Analyses of a typed table written earlier, and filters that run before the exports are shuffled."""

from __future__ import annotations

from dataclasses import replace
from tallyspark.plans import jobs
from tallyspark.session import HUGE_METHOD, new_output_dir
from tallyspark.sources.exports import users, valid_answers
from tallyspark.sources.tables import Survey
from tallyspark.spec import DEFAULT


def test_a_written_typed_table_gives_equal_results_without_another_shuffle(spark, small):
    path = new_output_dir(spark, "typed")
    Survey(spark, small).clean.write.parquet(path)
    spec = replace(DEFAULT, responses_path=path)
    assert "Exchange" not in Survey(spark, small, spec).clean._jdf.queryExecution().executedPlan().toString()
    one, other = (sorted(map(tuple, jobs.top_box_scores(spark, small, s).collect())) for s in (DEFAULT, spec))
    assert one == other and one


def test_users_are_chosen_before_the_shuffle(spark, small):
    plan = users(Survey(spark, small).clean)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter") and "Filter" not in plan[: plan.index("Aggregate")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_answers_are_dealt_out_before_copies_are_dropped(spark, small):
    """An aggregate in the scan would hold nearly all rows of its split in memory."""
    plan = _plan(users(Survey(spark, small).clean))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def _tally_plan(spark, folder: str, by: list[str]) -> str:
    plan = _plan(jobs._tallies(Survey(spark, folder), [DEFAULT.priority_battery, DEFAULT.fulfilment_battery], by))
    return plan[plan.rindex("Exchange"):]


def test_scans_for_the_gaps_of_a_wave_hold_no_answers(spark, small):
    assert "Aggregate" not in _tally_plan(spark, small, jobs.WAVE)


def test_scans_for_the_pooled_comparison_hold_no_answers(spark, small):
    assert "Aggregate" not in _tally_plan(spark, small, jobs.POOLED)


def test_partitions_for_the_gaps_of_a_wave_are_not_merged(spark, small):
    """Merged up to 64 MB of compressed answers, they would take some twenty times that in memory."""
    assert "REPARTITION_BY_NUM" in _tally_plan(spark, small, jobs.WAVE)


def test_partitions_for_the_pooled_comparison_are_not_merged(spark, small):
    assert "REPARTITION_BY_NUM" in _tally_plan(spark, small, jobs.POOLED)


def test_copies_of_whole_answers_are_found_without_sorting(spark, small):
    s = Survey(spark, small)
    assert "Sort" not in _plan(s.whole)
    whole, clean = (sorted(map(str, df.collect())) for df in (s.whole, s.clean))
    assert whole == clean and whole


def test_long_generated_methods_are_avoided_unless_the_session_says_otherwise(spark, small):
    before = spark.conf.get(HUGE_METHOD)
    try:
        for own, expected in (("65535", "8000"), ("20000", "20000")):
            spark.conf.set(HUGE_METHOD, own)
            Survey(spark, small).clean
            assert spark.conf.get(HUGE_METHOD) == expected
    finally:
        spark.conf.set(HUGE_METHOD, before)


def test_wide_tables_are_not_read_in_one_long_method(spark, small):
    """Spark marks steps that share a generated method with a star."""
    rows = Survey(spark, small).export_rows
    assert "*(" not in _plan(rows) and "*(" in _plan(rows.select("export_file", "row_no"))
