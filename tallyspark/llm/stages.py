"""Stages of the corpus pipeline: documents in, kept documents out, same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import benchmark_overlap, language, near_duplicates, personal_data, source_mix
from tallyspark.llm.tables import free_name, read


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or have no letter go."""
    found = language.languages(F.col("text"), language.fit(docs), docs)
    return docs.where(found["lang"] != language.UNKNOWN)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return near_duplicates.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten words in a row with a test item."""
    return benchmark_overlap.drop_contaminated(docs, read(spark, folder, "benchmark"))


def masked_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; n_chars follows the new text."""
    masked = personal_data.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or sampled so that the sources weigh 5, 2, 1 in turn."""
    into = free_name(docs.columns, "mix")
    return source_mix.expand(source_mix.mix(docs, into=into), into)
