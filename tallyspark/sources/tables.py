"""Reading the survey tables and keeping the derived lookups together."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import keep_code_compiled
from tallyspark.sources import codebooks, exports
from tallyspark.spec import DEFAULT, Questionnaire

TABLES = (
    "export_rows",
    "export_files",
    "survey_waves",
    "var_codebook",
    "value_codebook",
    "category_order",
    "label_aliases",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    keep_code_compiled(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Survey:
    """Lazily read survey tables plus the lookups every analysis shares.

    Nothing is computed on construction; each property is a DataFrame plan,
    built once per instance so that a job composing several analyses reuses
    the same plan nodes (and Spark can reuse their exchanges).
    """

    def __init__(self, spark: SparkSession, folder: str, spec: Questionnaire = DEFAULT):
        self.spark = spark
        self.folder = folder
        self.spec = spec

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def export_rows(self) -> DataFrame:
        return self.table("export_rows")

    @cached_property
    def export_files(self) -> DataFrame:
        return self.table("export_files")

    @cached_property
    def survey_waves(self) -> DataFrame:
        return self.table("survey_waves")

    @cached_property
    def var_codebook(self) -> DataFrame:
        return self.table("var_codebook")

    @cached_property
    def value_codebook(self) -> DataFrame:
        return self.table("value_codebook")

    @cached_property
    def category_order(self) -> DataFrame:
        return self.table("category_order")

    @cached_property
    def label_aliases(self) -> DataFrame:
        return self.table("label_aliases")

    @cached_property
    def columns(self) -> list[str]:
        """Export column names, in export order (read from the file schema)."""
        return self.clean.columns if self.spec.responses_path else self.export_rows.columns

    @cached_property
    def clean(self) -> DataFrame:
        if self.spec.responses_path:
            return exports.valid_answers(self.spark.read.parquet(self.spec.responses_path), self.spec)
        return exports.clean_responses(self.export_rows, self.spec)

    @cached_property
    def whole(self) -> DataFrame:
        """The rows of ``clean``, for jobs that write or read all their columns."""
        return self.clean if self.spec.responses_path else exports.without_copies(self.landed)

    @cached_property
    def landed(self) -> DataFrame:
        """Like ``clean``, but a row that landed several times may occur as often."""
        return self.clean if self.spec.responses_path else exports.landed_answers(self.export_rows, self.spec)

    @cached_property
    def variables(self) -> DataFrame:
        return codebooks.variable_catalogue(self.var_codebook)

    @cached_property
    def values(self) -> DataFrame:
        return codebooks.value_catalogue(self.value_codebook)

    @cached_property
    def display(self) -> DataFrame:
        return codebooks.display_names(
            self.spark, self.columns, self.variables, self.label_aliases, self.spec
        )
