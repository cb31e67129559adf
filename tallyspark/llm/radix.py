"""Order rows by whole-number columns with a distributed radix sort.

Rows are sorted by one digit of the key after another, the least digit first.
Each pass is a stable counting sort: rows lie in blocks; Spark counts every digit in
every block, running totals over digits and blocks give the place where each group
of a block begins, and rows keep their order within their group.  No task holds more
than one block, however many rows share a digit or a whole key.

Nulls come first.  Rows with equal keys take successive places in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import free_name, written

DIGIT = 12  # bits
BLOCK = 17  # bits of the place within a block: 131072 rows
LOWEST = -(2**63)


def digits(varying: int) -> list[int]:
    """How far to shift a key for each digit, given the bits in which keys differ."""
    shifts, at = [], 0
    while varying >> at:
        if varying >> at & 1:
            shifts.append(at)
            at += DIGIT
        else:
            at += 1
    return shifts


def one_pass(rows: DataFrame, key: str, shift: int, place: str) -> DataFrame:
    """The rows with new places: ordered by one digit of `key`, else by their old place."""
    digit, block, before, offset = (free_name(rows.columns, name) for name in ("digit_", "block_", "before_", "offset_"))
    # As unsigned numbers, negative keys would follow positive ones: the sign bit is turned over.
    unsigned = F.coalesce(F.col(key), F.lit(LOWEST)).bitwiseXOR(F.lit(LOWEST))
    dealt = rows.withColumn(block, F.shiftright(place, BLOCK)).withColumn(
        digit, F.shiftrightunsigned(unsigned, shift).bitwiseAND(F.lit(2**DIGIT - 1))
    )
    counts = dealt.groupBy(block, digit).agg(F.count("*").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # At most 4096 totals, one for each digit.
    totals = counts.groupBy(digit).agg(F.sum("n").alias("n"))
    smaller = totals.select(digit, F.coalesce(F.sum("n").over(earlier.orderBy(digit)), F.lit(0)).alias(before))
    in_digit = F.coalesce(F.sum("n").over(earlier.partitionBy(digit).orderBy(block)), F.lit(0))
    offsets = counts.select(block, digit, in_digit.alias(offset)).join(F.broadcast(smaller), digit)
    offsets = offsets.select(block, digit, (F.col(offset) + F.col(before)).alias(offset))
    nth = F.row_number().over(Window.partitionBy(block, digit).orderBy(place))
    moved = dealt.withColumn(before, nth).join(offsets, [block, digit])
    return moved.withColumn(place, F.col(offset) + F.col(before) - 1).select(*rows.columns)


def ranked(rows: DataFrame, keys: list[str], into: str = "rank") -> DataFrame:
    """The rows with their rank, from 1, in ascending order of the `keys` (of type long)."""
    rows = written(rows.withColumn(into, F.monotonically_increasing_id()), "unsorted")
    filled = [F.coalesce(F.col(key), F.lit(LOWEST)) for key in keys]
    spans = rows.agg(*(F.struct(F.bit_or(k), F.bit_and(k)) for k in filled)).first()
    passes = [(key, shift) for key, span in zip(keys, spans, strict=True) for shift in digits(((span[0] or 0) ^ (span[1] or 0)) % 2**64)]
    # The last key counts least, so it goes first.
    order = [step for key in reversed(keys) for step in passes if step[0] == key]
    for key, shift in order or [(keys[0], 0)]:
        rows = written(one_pass(rows, key, shift, into), "sorted")
    return rows.withColumn(into, F.col(into) + 1)
