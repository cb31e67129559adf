"""Result files read back exactly; a matrix has one value per cell."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.cells import code_text

CELLS = "item string, other string, value double"


def test_codes_are_plain_decimals_at_any_size(spark):
    codes = {7.0: "7", 2.5: "2.5", -9.0: "-9", -0.0: "0", 1e16: "10000000000000000", 12345678.5: "12345678.5", 1e-7: "0.0000001"}
    rows = spark.createDataFrame([(c, t) for c, t in codes.items()], "code double, text string")
    assert all(r[0] == r[1] for r in rows.select(code_text("code"), "text").collect())
    assert spark.range(1).select(code_text(F.lit(None).cast("double"))).first()[0] is None
