"""The corpus pipeline: from crawled documents to a training mix.

Each stage takes (spark, docs, folder) and returns the documents that it keeps;
its result is written, and the next stage reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import stages
from tallyspark.llm.tables import read
from tallyspark.session import new_output_dir

STAGES = [
    ("language", stages.known_language),
    ("near_duplicates", stages.one_of_each_group),
    ("benchmark", stages.without_benchmark),
    ("personal_data", stages.masked_personal_data),
    ("source_mix", stages.mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
