"""Reports of a survey of six people, made up for the test, against figures worked out by hand."""

from __future__ import annotations

import pytest

from tallyspark.plans import jobs, year_jobs

ANSWERS = ["A101", "A202", "A301_01", "A301_02", "A302_01", "A302_02", "A305_01", "A305_02", "A401",
           "A501_01", "A501_02", "A501_03", "A502", "A601", "A602"]
PEOPLE = [
    # uses | how often | importance | priorities | fulfilled | satisfied | reasons against | text | age, gender
    ["1", "1", "1", "3", "2", "1", "2", "1", "2", None, None, None, None, "1", "1"],
    ["1", "1", "2.0", "4", "2", "1", "1", "1", "2", None, None, None, None, "1", "2"],
    ["1", "2", " 2", "1", "1", "2", "2", "1", "4", None, None, None, None, "2", "1"],
    ["1", "2", "5", "x", "2", "2", "1", "1", None, None, None, None, None, "2", "2"],
    ["2", None, None, None, None, None, None, None, None, "2", "1", "2", "slow", "1", "1"],
    ["2", None, None, None, None, None, None, None, None, "1", "2", "2", None, "2", None],
]
VARIABLES = [
    ("A101", "Uses it", "NOMINAL"), ("A202", "How often", "ORDINAL"),
    ("A301_01", "Importance: Speed", "ORDINAL"), ("A301_02", "Importance: Price", "ORDINAL"),
    ("A302_01", "Priority: Speed", "DICHOTOMOUS"), ("A302_02", "Priority: Price", "DICHOTOMOUS"),
    ("A305_01", "Fulfilled: Speed", "DICHOTOMOUS"), ("A305_02", "Fulfilled: Price", "DICHOTOMOUS"),
    ("A401", "Satisfaction", "ORDINAL"),
    ("A501_01", "Reasons: No need", "DICHOTOMOUS"), ("A501_02", "Reasons: Andere Wege", "DICHOTOMOUS"),
    ("A501_03", "Reasons: Andere", "DICHOTOMOUS"), ("A601", "Age", "ORDINAL"), ("A602", "Gender", "NOMINAL"),
]
VALUES = [
    ("A101", "1", "yes"), ("A101", "2", "no"), ("A202", "1", "daily"), ("A202", "2", "weekly"),
    ("A401", "2", "good"), ("A401", "4", "bad"), ("A401", "-9", "no answer"),
    ("A601", "1", "young"), ("A601", "2", "old"), ("A602", "1", "female"), ("A602", "2", "male"),
]
ORDER = [("A501", 1, "No need"), ("A501", 2, "Andere"), ("A501", 3, "Too costly"),
         ("A601", 1, "young"), ("A601", 2, "middle"), ("A601", 3, "old")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("survey")

    def write(name: str, rows: list, schema: str) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")

    rows = [("f1", 1, "W1", None, *(f"Question {c}" for c in ANSWERS))]
    rows += [("f1", k + 2, "W1", f"r{k}", *person) for k, person in enumerate(PEOPLE)]
    rows = [(*r[:4], None, *r[4:]) for r in rows]
    meta = "export_file string, row_no int, survey_code string, respondent_ref string, submitted_at timestamp"
    write("export_rows", rows * 2, f"{meta}, " + ", ".join(f"{c} string" for c in ANSWERS))  # the file landed twice
    write("var_codebook", [(k, *v) for k, v in enumerate(VARIABLES)], "line_no long, var_name string, label string, var_type string")
    write("value_codebook", [(k, *v) for k, v in enumerate(VALUES)], "line_no long, var_name string, response_code string, meaning string")
    write("category_order", [(k, *v) for k, v in enumerate(ORDER)], "line_no long, var_name string, position int, category string")
    write("label_aliases", [(1, "*", "weekly", "each week")], "line_no long, scope string, long_label string, short_label string")
    return str(path)


def _rows(table, *columns: str) -> set:
    return {tuple(r) for r in table.select(*columns).collect()}


def test_single_questions(spark, folder):
    got = _rows(jobs.single_question_frequencies(spark, folder), "var", "answer", "n", "base", "pct", "position")
    assert got == {
        ("A101", "yes", 4, 6, 66.67, 1), ("A101", "no", 2, 6, 33.33, 2),
        ("A202", "daily", 2, 4, 50.0, 1), ("A202", "each week", 2, 4, 50.0, 2),
        ("A401", "good", 2, 4, 50.0, 1), ("A401", "bad", 1, 4, 25.0, 2), ("A401", "no answer", 1, 4, 25.0, 3),
        ("A601", "old", 3, 6, 50.0, 1), ("A601", "young", 3, 6, 50.0, 2),
        ("A602", "female", 3, 6, 50.0, 1), ("A602", "male", 2, 6, 33.33, 2), ("A602", "Missing", 1, 6, 16.67, 3),
    }


def test_multiple_response(spark, folder):
    got = _rows(jobs.multi_response_tables(spark, folder), "battery", "option", "n", "base", "pct", "position")
    assert got >= {
        ("A302", "Speed", 3, 5, 60.0, 1), ("A302", "Price", 2, 5, 40.0, 2),
        ("A305", "Speed", 2, 2, 100.0, 1), ("A305", "Price", 0, 2, 0.0, 2),
    }
    got = _rows(jobs.merged_multi_response(spark, folder), "battery", "option", "n", "base", "pct", "position")
    assert got == {("A501", "No need", 1, 4, 25.0, 1), ("A501", "Andere", 3, 4, 75.0, 2), ("A501", "Too costly", None, 4, None, 3)}


def test_features(spark, folder):
    got = {r["feature"]: (r["top_box_pct"], r["priority_pct"], r["fulfilled_pct"]) for r in jobs.feature_comparison(spark, folder).collect()}
    assert got == {"Speed": (75.0, 75.0, 50.0), "Price": (pytest.approx(100 / 3, abs=0.05), 50.0, 0.0)}


def test_segments(spark, folder):
    profile = jobs.segment_profile(spark, folder).where("segment = 'A601'")
    assert _rows(profile, "level", "feature", "top_box_pct", "fulfilled_pct", "position") == {
        ("young", "Speed", 100.0, None, 2), ("young", "Price", 0.0, None, 2),
        ("old", "Speed", 50.0, None, 1), ("old", "Price", 100.0, None, 1),
        ("young", "Speed", None, 50.0, 2), ("young", "Price", None, 0.0, 2),
        ("old", "Speed", None, 50.0, 1), ("old", "Price", None, 0.0, 1),
    }
    matrix = jobs.segment_matrix(spark, folder).where("segment = 'A601' AND metric = 'top_box'")
    assert _rows(matrix, "feature", "level", "value", "position") == {
        ("Speed", "young", 100.0, 1), ("Speed", "middle", None, 2), ("Speed", "old", 50.0, 3),
        ("Price", "young", 0.0, 1), ("Price", "middle", None, 2), ("Price", "old", 100.0, 3),
    }


def test_all_analyses_together(spark, folder):
    found = {(r["analysis"], r["subject"], r["split"], r["measure"]): r["value"] for r in year_jobs.complete_survey_analysis(spark, folder).collect()}
    assert found["descriptives", "A401", "good", "pct"] == 50.0
    assert found["comparison", "Speed", None, "priority_pct"] == 75.0
    assert found["correlation", "A202", "A401", "rho"] == pytest.approx(1.0)
    assert found["segments", "Price", "A601: old", "top_box_pct"] == 100.0
    # One of two people in each age group says that speed is fulfilled, so the groups do not differ.
    assert found["tests", "A305_01", "A601", "stat"] == pytest.approx(0.0)
    assert found["tests", "A305_01", "A601", "p_value"] == pytest.approx(1.0)
