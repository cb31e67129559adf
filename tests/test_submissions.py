"""Latest submissions and long answers: right counts, and no more work than they need."""

from __future__ import annotations

from datetime import datetime

import pytest

from tallyspark.operators import respondents
from tallyspark.plans import jobs


def plan_lines(spark, df) -> str:
    """The optimized plan with all its columns, without the lines that list a table's columns."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    return "\n".join(line for line in plan.splitlines() if "Relation" not in line)


@pytest.mark.parametrize("code", ["w1", None])
def test_rows_that_landed_again_are_one_submission(spark, code):
    schema = "export_file string, row_no int, survey_code string, respondent_ref string, submitted_at timestamp, A401 double"
    # Made-up answers: one respondent submits twice, and file a landed twice.
    rows = spark.createDataFrame(
        [
            ("a", 2, code, " R1", datetime(2024, 1, 1), 1.0),
            ("b", 2, code, "r1", datetime(2024, 1, 2), 5.0),
            ("a", 3, code, "r2", None, 3.0),
            ("a", 4, code, None, None, 4.0),
        ],
        schema,
    )
    landed = rows.unionByName(rows.where("export_file = 'a'"))
    want = {(code, "r1", 5.0, 2), (code, "r2", 3.0, 1)}
    for found in (respondents.latest_submission(rows), respondents.latest_submission(rows, landed)):
        assert {tuple(r) for r in found.select("survey_code", "respondent_key", "A401", "submissions").collect()} == want


def test_whole_answers_are_shuffled_once(spark, small):
    assert "first(A502" not in plan_lines(spark, jobs.latest_submission(spark, small))


def test_frequencies_per_respondent_read_only_single_questions(spark, small):
    plan = plan_lines(spark, jobs.deduplicated_frequencies(spark, small))
    assert "A401" in plan and "A301_01" not in plan


def test_long_answers_find_the_battery_without_splitting_text(spark, small):
    assert "split(" not in plan_lines(spark, jobs.long_answers(spark, small))
