"""Codebook catalogues and display names.

The codebook tables are small and fixed per questionnaire, but they are dirty:
lines repeat with other text (the later line wins), codes are written ``5.0``
for 5, and some variables have no column in the exports.  These functions turn
them into clean lookup tables.  Joins against them are left to Spark's
size-checked automatic broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.cells import after_prefix, before_prefix, parse_cell
from tallyspark.spec import DEFAULT, Questionnaire


def variable_catalogue(var_codebook: DataFrame) -> DataFrame:
    """One row per variable: latest label and type, position of first mention."""
    latest = var_codebook.groupBy("var_name").agg(
        F.max_by(F.struct("label", "var_type"), "line_no").alias("w"),
        F.min("line_no").alias("first_line"),
    )
    order = Window.orderBy("first_line", "var_name")
    return latest.select(
        "var_name",
        F.col("w.label").alias("label"),
        F.col("w.var_type").alias("var_type"),
        F.row_number().over(order).cast("int").alias("position"),
        before_prefix("w.label").alias("group"),
        after_prefix("w.label").alias("item"),
    )


def value_catalogue(value_codebook: DataFrame) -> DataFrame:
    """One meaning per (variable, numeric code); codes parse like answer cells."""
    coded = value_codebook.select(
        "var_name", parse_cell("response_code").alias("code"), "meaning", "line_no"
    ).where(F.col("code").isNotNull())
    return coded.groupBy("var_name", "code").agg(
        F.max_by("meaning", "line_no").alias("meaning")
    )


def alias_lookup(pairs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Short labels for distinct (var, text) pairs.

    An alias line applies when its long label equals the text exactly and its
    scope is the variable, the variable's battery prefix, or ``*``; the line
    with the largest line_no wins.  Returns (var, text, short) for the pairs
    that have an alias.
    """
    a = aliases.select(
        F.col("scope").alias("_scope"),
        F.col("long_label").alias("_long"),
        F.col("short_label").alias("_short"),
        F.col("line_no").alias("_line"),
    )
    p = pairs.select("var", "text").where(F.col("text").isNotNull()).distinct()
    prefix = F.get(F.split(F.col("var"), "_", 2), 0)
    scoped = (F.col("_scope") == F.col("var")) | (F.col("_scope") == prefix) | (
        F.col("_scope") == "*"
    )
    matched = p.join(a, (F.col("_long") == F.col("text")) & scoped, "inner")
    return matched.groupBy("var", "text").agg(F.max_by("_short", "_line").alias("short"))


def apply_aliases(
    df: DataFrame, var_col: str, text_col: str, aliases: DataFrame, out_col: str
) -> DataFrame:
    """Add ``out_col``: the alias of ``text_col`` for ``var_col``, else the text."""
    pairs = df.select(F.col(var_col).alias("var"), F.col(text_col).alias("text"))
    lookup = alias_lookup(pairs, aliases).select(
        F.col("var").alias("_av"), F.col("text").alias("_at"), F.col("short").alias("_as")
    )
    joined = df.join(
        lookup, (F.col(var_col) == F.col("_av")) & (F.col(text_col) == F.col("_at")), "left"
    )
    return joined.withColumn(out_col, F.coalesce("_as", F.col(text_col))).drop(
        "_av", "_at", "_as"
    )


def answer_column_table(
    spark: SparkSession, columns: list[str], spec: Questionnaire = DEFAULT
) -> DataFrame:
    """The export's answer columns (all after the metadata) with their order."""
    answers = [c for c in columns if c not in spec.meta_columns]
    return spark.createDataFrame(
        [(c, i + 1) for i, c in enumerate(answers)], "var_name string, column_no int"
    )


def display_names(
    spark: SparkSession,
    columns: list[str],
    variables: DataFrame,
    aliases: DataFrame,
    spec: Questionnaire = DEFAULT,
) -> DataFrame:
    """Display name of every numeric answer column.

    label is the catalogue label (the column name if uncatalogued), stripped
    the text after its first ``': '``, display the alias of stripped.  Also
    carries the catalogue position and the column's export order.
    """
    numeric = set(spec.numeric_columns(columns))
    cols = answer_column_table(spark, columns, spec).where(F.col("var_name").isin(sorted(numeric)))
    cat = variables.select("var_name", "label", F.col("position").alias("catalogue_position"))
    named = cols.join(cat, "var_name", "left").select(
        "var_name",
        "column_no",
        "catalogue_position",
        F.coalesce("label", "var_name").alias("label"),
    )
    stripped = named.withColumn("stripped", after_prefix("label"))
    return apply_aliases(stripped, "var_name", "stripped", aliases, "display")


def single_question_list(variables: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Catalogued categorical single questions and the base each one uses."""
    batteries = [F.col("var_name").startswith(f"{b}_") for b in spec.batteries]
    member = batteries[0]
    for b in batteries[1:]:
        member = member | b
    chosen = variables.where(F.col("var_type").isin(list(spec.categorical_types)) & ~member)
    return chosen.select(
        "var_name",
        "var_type",
        F.when(F.col("var_name").isin(list(spec.everyone)), F.lit("all"))
        .otherwise(F.lit("users"))
        .alias("base_rule"),
        "position",
    )


def codebook_conflicts(var_codebook: DataFrame, value_codebook: DataFrame) -> DataFrame:
    """Variables and (variable, code) pairs defined on more than one line."""
    variables = (
        var_codebook.groupBy("var_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("label").alias("variants"),
            F.max("line_no").alias("winner_line"),
        )
        .where(F.col("lines") >= 2)
        .select(
            F.lit("variable").alias("kind"),
            "var_name",
            F.lit(None).cast("double").alias("code"),
            "lines",
            "variants",
            "winner_line",
        )
    )
    values = (
        value_codebook.select(
            "var_name", parse_cell("response_code").alias("code"), "meaning", "line_no"
        )
        .where(F.col("code").isNotNull())
        .groupBy("var_name", "code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("meaning").alias("variants"),
            F.max("line_no").alias("winner_line"),
        )
        .where(F.col("lines") >= 2)
        .select(F.lit("value").alias("kind"), "var_name", "code", "lines", "variants", "winner_line")
    )
    return variables.unionByName(values).select(
        "kind",
        "var_name",
        "code",
        F.col("lines").cast("long"),
        F.col("variants").cast("long"),
        F.col("winner_line").cast("long"),
    )


def codebook_coverage(
    spark: SparkSession, columns: list[str], var_codebook: DataFrame, spec: Questionnaire = DEFAULT
) -> DataFrame:
    """Catalogued variables against exported answer columns, by exact name."""
    data = answer_column_table(spark, columns, spec).select(
        "var_name", F.lit(True).alias("in_data")
    )
    cat = var_codebook.groupBy("var_name").agg(
        F.max_by("var_type", "line_no").alias("var_type"),
        F.count(F.lit(1)).alias("duplicate_lines"),
    )
    joined = cat.withColumn("in_catalogue", F.lit(True)).join(data, "var_name", "full")
    return joined.select(
        "var_name",
        F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
        F.coalesce("in_data", F.lit(False)).alias("in_data"),
        "var_type",
        F.coalesce("duplicate_lines", F.lit(0)).cast("long").alias("duplicate_lines"),
    )


# Columns and types of the codebook tables when they arrive as text files.
CODEBOOK_COLUMNS = {
    "var_codebook": (
        ("line_no", "long"), ("var_name", "string"), ("label", "string"), ("var_type", "string"),
    ),
    "value_codebook": (
        ("line_no", "long"), ("var_name", "string"), ("response_code", "string"),
        ("meaning", "string"),
    ),
    "category_order": (
        ("line_no", "long"), ("var_name", "string"), ("position", "int"), ("category", "string"),
    ),
    "label_aliases": (
        ("line_no", "long"), ("scope", "string"), ("long_label", "string"),
        ("short_label", "string"),
    ),
}


def read_codebook_files(spark: SparkSession, paths, table: str, sep: str = "\t") -> DataFrame:
    """One codebook table from text files in any of the supported encodings.

    ``table`` names the table the files hold (a key of ``CODEBOOK_COLUMNS``);
    the result has that table's columns and types, so the catalogue functions
    of this module apply to it unchanged.  The later-line rules need line
    numbers, so a line without one raises an error that names its file.
    """
    from tallyspark.sources.delimited import read_delimited

    lines = read_delimited(spark, paths, sep)
    message = F.concat(F.lit("line without a line number in "), "source_file")
    numbered = lines.where(
        F.when(F.col("line_no").try_cast("long").isNotNull(), True).otherwise(F.raise_error(message).cast("boolean"))
    )
    return numbered.select(*[F.col(c).try_cast(t).alias(c) for c, t in CODEBOOK_COLUMNS[table]])


def read_variable_codebook(spark: SparkSession, paths, sep: str = "\t") -> DataFrame:
    """Variable codebook lines from text files; see :func:`read_codebook_files`."""
    return read_codebook_files(spark, paths, "var_codebook", sep)
