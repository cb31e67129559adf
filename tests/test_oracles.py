"""Every analysis against its DuckDB statement, which ranks row by row.

The DuckDB statements compute each result straight from its definition
(ranks over respondent rows, correlated lookups), so they check the
count-table method of the Spark jobs independently.
"""

from __future__ import annotations

import pytest

from compare import diff, duckdb_result
from plans import plan_problems
from tallyspark.plans import jobs
from tallyspark.plans.sql import statements

SQL = statements()
# Analyses whose answers depend most on dirty rows, rerun on the copy of the
# tables that carries nulls, repeated rows and repeated keys.
DIRTY = [
    "clean_responses",
    "cell_quarantine",
    "describe_survey",
    "export_quality",
    "late_share_by_wave",
    "latest_submission",
    "resubmission_changes",
    "single_question_frequencies",
    "segment_tests",
    "spearman_matrix",
    "wave_summary",
]


@pytest.mark.parametrize("name", SQL)
def test_matches_reference_sql(spark, small, name):
    oracle = duckdb_result(small, SQL[name])
    result = getattr(jobs, name)(spark, small)
    problems = plan_problems(result) + diff(result, oracle)
    assert not problems, "\n".join(problems)
