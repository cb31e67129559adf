"""Remove lines that many documents share: menus, notices, licence texts.

Each text is split into lines; the distinct ones are hashed, and Spark counts the
documents of every hash.  Lines found in too many documents are joined back to
the documents that hold them, and each text is put together again from the lines
that stay, in their order.

Two lines are the same if they are equal without white space at their ends and
with A-Z in lower case.  A text without a line break is one line, as is an empty or
null text; null becomes empty.  Rows that are equal in id and text count as one
document and lose the same lines.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyspark.llm.tables import free_name, written
from tallyspark.session import materialize

BLANKS = b" \t\n\x0b\x0c\r"
RESULT = "text string, n_lines long, n_dropped long"


def line_keys(text: str | None) -> list[bytes]:
    """What counts of each line, in order; bytes.lower() changes only A-Z."""
    return [line.strip(BLANKS) for line in (text or "").encode("utf-8", "replace").lower().split(b"\n")]


def distinct_keys(text: str | None, min_chars: int) -> list[bytes]:
    """The distinct keys of at least `min_chars` characters, by first appearance."""
    keys = dict.fromkeys(line_keys(text))
    return [key for key in keys if len(key) >= min_chars and len(key.decode()) >= min_chars]


def without(text: str | None, places: list[int] | None, min_chars: int) -> tuple[str, int, int]:
    """(text without the lines of the distinct keys at `places`, lines before, lines dropped)."""
    lines = (text or "").split("\n")
    if places is None:
        return text or "", len(lines), 0
    keys = distinct_keys(text, min_chars)
    gone = {keys[place] for place in places}
    kept = [line for line, key in zip(lines, line_keys(text), strict=True) if key not in gone]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_frequent_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_documents: int = 10,
    min_chars: int = 1,
    into: str = "lines",
) -> DataFrame:
    """The documents without lines that at least `min_documents` documents hold.

    Adds a struct column, named by `into`: the number of lines before, and of those dropped.
    """

    @F.pandas_udf("array<binary>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([[xxh3_128_digest(key) for key in distinct_keys(text, min_chars)] for text in texts], dtype=object)

    @F.pandas_udf(RESULT)
    def put_together(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = [without(text, gone, min_chars) for text, gone in zip(texts, places, strict=True)]
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    def document(id_: str | Column, text: str | Column) -> list[Column]:
        return [F.col(id_).alias("id"), F.xxhash64(text).alias("text_hash")]

    # A line travels as its hash; where it stands follows from its place among the distinct ones.
    spread = written(docs.select(*document(id_column, text_column), F.posexplode(hashes(text_column)).alias("place", "line")), "lines")
    # Equal rows are dropped before counting; documents without an id count too.
    counts = spread.groupBy("line").agg(F.count_distinct(F.struct("id", "text_hash")).alias("n"))
    # Kept apart from the join, so that Spark can split the rows of a very frequent line there.
    frequent = materialize(counts.where(F.col("n") >= min_documents).select("line"))
    found = spread.join(frequent, "line").groupBy(F.col("id").alias("id_"), F.col("text_hash").alias("hash_"))
    gone_, new = free_name(docs.columns, "gone_"), free_name(docs.columns, "new_")
    gone = found.agg(F.collect_set("place").alias("places_")).select(F.struct("*").alias(gone_))
    same = F.col(id_column).eqNullSafe(F.col(f"{gone_}.id_")) & (F.xxhash64(text_column) == F.col(f"{gone_}.hash_"))
    joined = docs.join(gone, same, "left").withColumn(new, put_together(text_column, f"{gone_}.places_"))
    counted = F.struct(f"{new}.n_lines", f"{new}.n_dropped")
    return joined.withColumn(into, counted).withColumn(text_column, F.col(f"{new}.text")).drop(gone_, new)
