"""Cell parsing, label text and rounding rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.functions.cells import (
    after_prefix,
    before_prefix,
    code_text,
    count_rejected,
    fixed_decimals,
    is_bad_cell,
    parse_cell,
    parse_columns,
    respondent_key,
    round_half_even,
)


def test_parse_cell_accepts_numbers_and_rejects_the_rest(spark):
    cells = [
        (" 2", 2.0), ("1 ", 1.0), ("02", 2.0), ("2.0", 2.0), ("1e0", 1.0), ("-9", -9.0),
        ("7", 7.0), ("+3", 3.0), ("1,5", None), ("x", None), ("NaN", None), ("", None),
        ("   ", None), (None, None), ("２", None), ("1d", None), ("0x1p3", None),
        ("Infinity", None), ("1e999", None), ("\t4\n", 4.0),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cells], "c string")
    got = [r[0] for r in df.select(parse_cell("c")).collect()]
    assert got == [v for _, v in cells]


def test_column_parsing_agrees_with_the_cell_rule(spark):
    cells = [
        " 2", "1 ", "02", "2.0", "1e0", "-9", "7", "+3", "1,5", "x", "NaN", "", "   ", None,
        "２", "1d", "0x1p3", "Infinity", "-1e999", "1e999", "\t4\n", "5",
    ]
    df = spark.createDataFrame([(i, c, c) for i, c in enumerate(cells)], "i int, a string, b string")
    parsed = parse_columns(df, ["a", "b"], ["i"]).orderBy("i").collect()
    single = df.select("i", parse_cell("a").alias("p"), is_bad_cell("a").alias("bad")).orderBy("i").collect()
    assert [r["a"] for r in parsed] == [r["p"] for r in single]
    assert [r["b"] for r in parsed] == [r["p"] for r in single]
    counted = count_rejected(df, ["a", "b"], ["i"], "bad").orderBy("i").collect()
    assert [r["bad"] for r in counted] == [2 * int(r["bad"]) for r in single]


def test_bad_cells_are_non_empty_rejects_only(spark):
    df = spark.createDataFrame([("x",), ("",), (" ",), (None,), ("3",), ("1,5",)], "c string")
    assert [r[0] for r in df.select(is_bad_cell("c")).collect()] == [True, False, False, False, False, True]


def test_label_prefix_is_split_at_the_first_separator(spark):
    df = spark.createDataFrame([("a: b: c",), ("plain",), ("x:y",)], "t string")
    rows = df.select(after_prefix("t"), before_prefix("t")).collect()
    assert [tuple(r) for r in rows] == [("b: c", "a"), ("plain", None), ("x:y", None)]


def test_rounding_is_half_to_even_like_numpy(spark):
    df = spark.createDataFrame([(1.0, 32.0), (1.0, 8.0), (3.0, 8.0), (2.0, 3.0), (0.0, 5.0)], "n double, b double")
    got = [r[0] for r in df.select(round_half_even(F.col("n") / F.col("b") * 100.0, 2)).collect()]
    assert got == [3.12, 12.5, 37.5, 66.67, 0.0]
    import math

    assert math.copysign(1.0, spark.range(1).select(round_half_even(F.lit(-0.001), 2)).first()[0]) == 1.0


def test_code_text_and_fixed_decimals(spark):
    df = spark.createDataFrame([(7.0,), (-9.0,), (2.5,), (None,)], "v double")
    assert [r[0] for r in df.select(code_text("v")).collect()] == ["7", "-9", "2.5", None]
    df2 = spark.createDataFrame([(0.43149,), (-0.2,), (1234.5,), (None,)], "v double")
    assert [r[0] for r in df2.select(fixed_decimals("v", 3)).collect()] == ["0.431", "-0.200", "1234.500", None]


def test_respondent_key_normalises_case_and_blanks(spark):
    df = spark.createDataFrame([("  R-AB12 ",), ("r-ab12",), (None,)], "r string")
    assert [r[0] for r in df.select(respondent_key("r")).collect()] == ["r-ab12", "r-ab12", None]
