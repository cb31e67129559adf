"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import new_output_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(id_column: str | Column, folds: int) -> Column:
    """The fold (0 to folds - 1) of a row, from the checksum of its id as text."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string").cast("binary")), F.lit(0)) % folds


def free_name(taken: list[str], wanted: str) -> str:
    """`wanted`, with underscores added until no column has that name."""
    lower = {name.lower() for name in taken}
    while wanted.lower() in lower:
        wanted += "_"
    return wanted


def written(df: DataFrame, name: str, group_mb: int = 128) -> DataFrame:
    """Write a large intermediate table to the shared folder and read it back.

    Tasks hold one row group of `group_mb` MB at a time; rows with long arrays need small ones.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.option("parquet.block.size", group_mb << 20).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(written_rows: DataFrame, most: int = 100_000) -> Callable[[DataFrame], DataFrame]:
    """How to join a short table to a long one: broadcast it if `written_rows` has at most `most` rows.

    A larger one is left to Spark, which shuffles both sides.
    """
    return F.broadcast if written_rows.count() <= most else lambda df: df


def hash_filter(hashes: DataFrame, column: str, bits: int = 27) -> Callable[[str], Column]:
    """A test for a column of hashes that lets through all of `hashes` and few others.

    It has one bit for each of 2 ** `bits` remainders (16 MB), however many hashes there are, so it only
    spares a join most of its rows; it cannot replace the join.
    """
    bit = F.pmod(F.col(column), F.lit(2**bits)) + 1  # Spark counts the bits of a bitmap from 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("held"))
    held = np.zeros((2**bits // 32768, 4096), np.uint8)
    for row in parts.collect():
        held[row["part"] - 1] = np.frombuffer(row["held"], np.uint8)
    shared = hashes.sparkSession.sparkContext.broadcast(held.ravel())

    @F.pandas_udf("boolean")
    def possible(found: pd.Series) -> pd.Series:
        at = found.to_numpy(np.int64) % 2**bits
        return pd.Series(shared.value[at >> 3] >> (at & 7) & 1 == 1)

    return possible
