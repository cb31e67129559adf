"""The plan checks themselves catch what they are meant to catch."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from plans import plan_problems


def test_window_over_answer_rows_is_flagged(spark, small):
    rows = spark.read.parquet(f"{small}/export_rows.parquet")
    ranked = rows.withColumn("r", F.row_number().over(Window.partitionBy("survey_code").orderBy("row_no")))
    assert plan_problems(ranked) == ["window over answer rows"]


def test_window_over_counts_passes(spark, small):
    rows = spark.read.parquet(f"{small}/export_rows.parquet")
    counts = rows.groupBy("survey_code").count()
    assert plan_problems(counts.withColumn("r", F.rank().over(Window.orderBy("count")))) == []


def test_python_evaluation_is_flagged(spark, small):
    rows = spark.read.parquet(f"{small}/export_rows.parquet")
    same = F.udf(lambda x: x, "string")
    assert plan_problems(rows.select(same("A101"))) == ["Python evaluation: BatchEvalPython"]
