"""Landed spreadsheet exports: typing, de-duplication and long form.

An export row arrives exactly as the spreadsheet held it: every answer cell is
text, row 1 of every file repeats the question texts, and a file that was
landed twice contributes all of its rows twice.  ``clean_responses`` turns
that into one typed row per respondent row; every analysis starts from it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.cells import count_rejected, is_bad_cell, parse_cell, parse_columns
from tallyspark.sources.delimited import read_delimited
from tallyspark.spec import DEFAULT, NO_COHORT, NON_USER, USER, Questionnaire

KEY = ["export_file", "row_no"]


def landed_answers(export_rows: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    """A typed row for every landed data row, copies of rows that landed again included.

    Question-text rows (row 1) are dropped, numeric answer cells are parsed
    by :func:`parse_cell`, free-text columns are copied.
    """
    cols = export_rows.columns
    numeric = spec.numeric_columns(cols)
    text = [c for c in cols if c in spec.text_columns]
    parsed = parse_columns(
        export_rows.where(F.col("row_no") > 1), numeric, [*spec.meta_columns, *text]
    )
    return valid_answers(parsed.select(*spec.meta_columns, *numeric, *text), spec)


def clean_responses(export_rows: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    """One typed row per distinct (export_file, row_no) data row.

    Copies of a row are identical, so :func:`landed_answers` parses them before
    the de-duplicating aggregate: only doubles cross the shuffle, and Catalyst
    prunes the columns a caller does not use from it.
    """
    typed = landed_answers(export_rows, spec)
    # survey_code is equal within copies, so keying on it as well changes
    # nothing but keeps the aggregate buffers fixed-width: analyses that do
    # not read the other text columns get a hash aggregate, not a sort.
    # Rows are dealt out before they are aggregated: few rows landed twice, so
    # an aggregate in the scan would hold nearly every row of its split in
    # memory and save next to nothing.  The screener is a key too, so that
    # Catalyst moves a filter on it below the aggregate and analyses of users
    # never shuffle the other answers.
    keys = dict.fromkeys([*KEY, "survey_code", *([spec.screener] if spec.screener in typed.columns else [])])
    # Their number of partitions is stated, since Spark would otherwise merge partitions up to
    # 64 MB of compressed answers, which take some twenty times as much memory in the aggregate.
    partitions = int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return typed.repartition(partitions, *KEY).dropDuplicates(list(keys)).select(*typed.columns)


def without_copies(typed: DataFrame) -> DataFrame:
    """One of the equal rows for each (export_file, row_no), for tables that are wanted with all columns.

    Texts are equal within copies, so keying on them too changes nothing, but only then
    does Spark find copies by hashing instead of sorting whole rows.
    """
    texts = [name for name, kind in typed.dtypes if kind == "string"]
    return typed.repartition(*KEY).dropDuplicates(list(dict.fromkeys([*KEY, *texts])))


def valid_answers(typed: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    """The typed table with the questionnaire's missing codes turned into null."""
    if not spec.missing_codes:
        return typed
    numeric = spec.numeric_columns(typed.columns)
    return typed.withColumns({c: F.when(~F.col(c).isin(*spec.missing_codes), F.col(c)) for c in numeric})


def cohort_of(spec: Questionnaire = DEFAULT) -> Column:
    """Screener cohort of an answer row: 'user', 'non_user' or 'none'."""
    s = F.col(spec.screener)
    return (
        F.when(s == spec.user_code, F.lit(USER))
        .when(s == spec.non_user_code, F.lit(NON_USER))
        .otherwise(F.lit(NO_COHORT))
    )


def with_cohort(clean: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    return clean.withColumn("cohort", cohort_of(spec))


def users(clean: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Answer rows whose screener says the respondent uses bots."""
    return clean.where(F.col(spec.screener) == spec.user_code)


def battery_column(var: Column, spec: Questionnaire = DEFAULT) -> Column:
    """Battery prefix of a variable-name column, null for single questions."""
    prefix = F.substring_index(var, "_", 1)
    return F.when(var.contains("_") & prefix.isin(list(spec.batteries)), prefix)


def long_answers(clean: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Every numeric answer cell as a row (export_file, row_no, survey_code,
    var, battery, value), null cells included."""
    numeric = spec.numeric_columns(clean.columns)
    ids = ["export_file", "row_no", "survey_code"]
    stacked = clean.select(*ids, *numeric).unpivot(ids, numeric, "var", "value")
    return stacked.select(
        *ids, "var", battery_column(F.col("var"), spec).alias("battery"), "value"
    )


def cell_quarantine(export_rows: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Non-empty numeric answer cells of data rows that fail to parse.

    Bad cells are rare, so they are filtered before the de-duplicating
    aggregate, which then only shuffles the rejects.
    """
    numeric = spec.numeric_columns(export_rows.columns)
    ids = ["export_file", "row_no", "survey_code"]
    raw = (
        export_rows.where(F.col("row_no") > 1)
        .select(*ids, *numeric)
        .unpivot(ids, numeric, "var_name", "raw_value")
    )
    rejects = raw.where(is_bad_cell("raw_value"))
    return rejects.dropDuplicates(["export_file", "row_no", "var_name"])


def export_quality(
    export_rows: DataFrame, export_files: DataFrame, spec: Questionnaire = DEFAULT
) -> DataFrame:
    """Per export file: data rows, landings, rows lacking a screener, bad cells.

    Each export row is reduced to a few small columns (bad-cell count,
    screener missing) before one aggregate by (file, row) collapses copies
    and counts them; a second, tiny aggregate rolls rows up per file.
    """
    numeric = spec.numeric_columns(export_rows.columns)
    screened = export_rows.select(
        "export_file",
        "row_no",
        "survey_code",
        *numeric,
        parse_cell(spec.screener).isNull().alias("no_screener"),
    )
    per_row = count_rejected(
        screened, numeric, ["export_file", "row_no", "survey_code", "no_screener"], "bad"
    )
    rows = per_row.groupBy(*KEY, "survey_code").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("bad").alias("bad"),
        F.max("no_screener").alias("no_screener"),
    )
    data = F.col("row_no") > 1
    files = rows.groupBy("export_file").agg(
        F.max("survey_code").alias("row_survey_code"),
        F.count_if(data).alias("data_rows"),
        F.coalesce(F.sum(F.when(F.col("row_no") == 1, F.col("copies"))), F.lit(0)).alias(
            "landings"
        ),
        F.count_if(data & F.col("no_screener")).alias("no_screener"),
        F.coalesce(F.sum(F.when(data, F.col("bad"))), F.lit(0)).cast("long").alias("bad_cells"),
    )
    listed = export_files.select(
        "export_file", F.col("survey_code").alias("listed_survey_code"), F.lit(True).alias("listed")
    )
    joined = files.join(listed, "export_file", "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "export_file",
        F.coalesce("listed_survey_code", "row_survey_code").alias("survey_code"),
        F.coalesce("data_rows", zero).alias("data_rows"),
        F.coalesce("landings", zero).cast("long").alias("landings"),
        F.coalesce("no_screener", zero).alias("no_screener"),
        F.coalesce("bad_cells", zero).alias("bad_cells"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )


def read_text_exports(spark: SparkSession, folders: Mapping[str, str], sep: str = "\t") -> DataFrame:
    """Export rows delivered as delimited text, one folder for each stated encoding.

    The first line of a file names its columns, in any order.  The result has the columns of
    the landed Parquet table: answers as text, and row number and time typed.
    """
    parts = [read_delimited(spark, path, sep, encoding) for encoding, path in folders.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    typed = {"row_no": "int", "submitted_at": "timestamp"}
    meta = ["export_file", "row_no", "survey_code", "respondent_ref", "submitted_at"]
    answers = sorted(set(rows.columns) - {*meta, "source_file", "source_encoding"})
    return rows.select(*(F.col(c).cast(typed.get(c, "string")).alias(c) for c in [*meta, *answers]))
