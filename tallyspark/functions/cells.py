"""Scalar column expressions shared by every job.

All of them are built from native Spark SQL functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A cell is a number when, after trimming white space, it is an optional sign,
# ASCII digits with an optional decimal point and fraction, and an optional
# exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text matches the number rule; null for null input."""
    return strip_ws(c).rlike(NUMBER_PATTERN)


# The same rule with surrounding white space allowed, for one-pass matching;
# Spark's cast from text to double trims that white space itself.
_PADDED_NUMBER = r"^\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*$"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _digit_sql(c: str) -> str:
    # Most answer codes are a single digit, which needs no pattern.
    return f"WHEN length({c}) = 1 AND {c} BETWEEN '0' AND '9' THEN double(ascii({c}) - 48)"


def _parse_sql(name: str) -> str:
    c = _quoted(name)
    value = f"try_cast({c} AS DOUBLE)"
    return (
        f"CASE {_digit_sql(c)} WHEN {c} RLIKE r'{_PADDED_NUMBER}' AND abs({value}) < double('Infinity') "
        f"THEN {value} END"
    )


def _number_or_flag_sql(name: str) -> str:
    # The matched cell cast to double, which is infinite when an exponent is
    # out of range; a non-empty cell that does not match becomes NaN.
    c = _quoted(name)
    return (
        f"CASE {_digit_sql(c)} WHEN {c} RLIKE r'{_PADDED_NUMBER}' THEN try_cast({c} AS DOUBLE) "
        f"WHEN {c} RLIKE r'\\S' THEN double('NaN') END"
    )


def _rejected(name: str) -> Column:
    c = F.col(name)
    return F.coalesce(~(F.abs(c) < float("inf")), F.lit(False))


def parse_columns(df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """``keep`` as they are plus every column of ``names`` parsed by :func:`parse_cell`."""
    return df.select(*keep, *[parse_cell(c).alias(c) for c in names])


def count_rejected(df: DataFrame, names: list[str], keep: list[str], alias: str) -> DataFrame:
    """``keep`` plus the number of cells of ``names`` that :func:`is_bad_cell` flags."""
    raw = df.select(*keep, *[F.expr(_number_or_flag_sql(c)).alias(c) for c in names])
    total = sum((_rejected(c).cast("long") for c in names), F.lit(0).cast("long"))
    return raw.select(*keep, total.alias(alias))


def parse_cell(c: Column | str) -> Column:
    """Parse one exported answer cell to a double, anything else to null.

    ``' 2'``, ``'02'``, ``'2.0'`` and ``'1e0'`` are numbers; ``'1,5'``, ``'x'``,
    ``'NaN'``, blanks and full-width digits are not.  Non-finite results
    (an exponent out of range) are null as well.  A column given by name is
    parsed through one SQL expression, which keeps plans over dozens of
    answer columns quick to build.
    """
    if isinstance(c, str):
        return F.expr(_parse_sql(c))
    text = strip_ws(c)
    value = text.try_cast("double")
    finite = F.abs(value) < float("inf")
    return F.when(text.rlike(NUMBER_PATTERN) & finite, value)


def is_bad_cell(c: Column | str) -> Column:
    """Non-empty cell (after trimming) that the number rule rejects; never null."""
    if isinstance(c, str):
        col = _quoted(c)
        return F.expr(f"coalesce({col} RLIKE r'\\S' AND ({_parse_sql(c)}) IS NULL, false)")
    text = strip_ws(c)
    return F.coalesce((F.length(text) > 0) & parse_cell(c).isNull(), F.lit(False))


def respondent_key(c: Column | str) -> Column:
    """Respondent reference with white space stripped and lower-cased."""
    return F.lower(strip_ws(c))


def after_prefix(c: Column | str) -> Column:
    """Text after the first ``': '``; the whole text when there is none."""
    col = _col(c)
    return F.coalesce(F.get(F.split(col, ": ", 2), 1), col)


def before_prefix(c: Column | str) -> Column:
    """Text before the first ``': '``; null when there is none."""
    col = _col(c)
    parts = F.split(col, ": ", 2)
    return F.when(F.size(parts) > 1, F.get(parts, 0))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale, round half to even, unscale; negative zero becomes zero.

    This is how NumPy rounds floats, so percentages agree with the values a
    pandas analysis prints.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale + F.lit(0.0)


def percent(n: Column | str, base: Column | str) -> Column:
    """``n / base * 100`` as a double; null when base is 0 or null."""
    return F.try_divide(_col(n).cast("double"), _col(base).cast("double")) * 100.0


def code_text(c: Column | str) -> Column:
    """A number as plain decimal text of any size: ``'7'`` for 7.0, ``'2.5'`` for 2.5."""
    # Adding 0 turns negative zero into zero; a double has at most 340 decimals that count.
    return F.call_function("format_number", _col(c) + F.lit(0.0), F.lit("0." + "#" * 340))


def fixed_decimals(c: Column | str, digits: int) -> Column:
    """Number written with exactly ``digits`` decimals, half to even."""
    col = _col(c)
    text = F.format_number(col, digits)
    return F.when(col.isNotNull(), F.regexp_replace(text, ",", ""))


def chi2_upper_tail(stat: Column | str, dof: Column | str) -> Column:
    """Upper tail probability of a chi-square distribution.

    Uses the regularised upper incomplete gamma function
    ``Q(dof / 2, stat / 2)`` from the Commons Math library that Spark ships.
    Null input gives null.
    """
    a = _col(dof).cast("double") / 2.0
    x = _col(stat).cast("double") / 2.0
    q = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        a,
        x,
    )
    return F.when(a.isNotNull() & x.isNotNull(), q.cast("double"))


def normal_two_sided(z: Column | str) -> Column:
    """Two-sided tail probability of a standard normal z score."""
    zc = _col(z).cast("double")
    return chi2_upper_tail(zc * zc, F.lit(1.0))
