"""Remove passages that repeat between or within documents, sentence by sentence.

The shortest runs of consecutive sentences with enough words are hashed, from each
sentence on and up to each sentence; they cover every longer run.  Runs with equal
hashes are joined over the whole corpus, the first one (least document id, then
least place) stays, and each sentence that lies in any other one is removed.

A sentence ends with punctuation before white space, or with a line.  A sentence of
more than `LONG` words is divided after words chosen by their content, and where a
word repeats, so that a passage is divided alike wherever it stands.  Case and white space do not count.

A text that is null stays null.  Rows that are equal in id and text count as one
document: what the first of them keeps, all of them keep.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyspark.llm.tables import free_name, hash_filter, written
from tallyspark.session import materialize

SENTENCE_END = re.compile(r"[.!?]+\s+|\n\s*")
WORD = re.compile(r"\S+\s*")
LONG = 24


def sentences(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, words, hash) of each sentence; together they cover the text."""
    start = 0
    for end in [*(m.end() for m in SENTENCE_END.finditer(text)), len(text)]:
        words = text[start:end].lower().split()
        if len(words) <= LONG:
            if end > start:
                yield start, end, len(words), xxh3_64_intdigest(" ".join(words))
        else:
            first = 0
            for k, match in enumerate(WORD.finditer(text, start, end)):
                again = k > first and words[k] == words[k - 1]
                if again or k == len(words) - 1 or xxh3_64_intdigest(words[k]) % 8 == 0:
                    yield start, match.end(), k + 1 - first, xxh3_64_intdigest(" ".join(words[first : k + 1]))
                    start, first = match.end(), k + 1
        start = end


def run_bounds(words: list[int], min_words: int, min_sentences: int) -> list[tuple[int, int]]:
    """(start, end) of the shortest runs that are long enough, from each sentence on and up to each sentence, in order."""

    def ends(sizes: list[int]) -> list[int]:
        total = np.concatenate(([0], np.cumsum(sizes)))
        found = np.maximum(np.searchsorted(total, total[:-1] + min_words), np.arange(len(sizes)) + min_sentences)
        return found[found <= len(sizes)].tolist()

    size = len(words)
    return sorted({*enumerate(ends(words)), *((size - end, size - k) for k, end in enumerate(ends(words[::-1])))})


def runs(text: str | None, min_words: int, min_sentences: int) -> np.ndarray:
    """Hashes of these runs, in their order."""
    found = list(sentences(text or ""))
    hashes = np.array([h for *_, h in found], np.uint64)
    bounds = run_bounds([n for _, _, n, _ in found], min_words, min_sentences)
    signed = (xxh3_64_intdigest(hashes[a:b].tobytes()) - 2**63 for a, b in bounds)
    return np.fromiter(signed, np.int64, len(bounds))


def cut(text: str, removed: np.ndarray, min_words: int, min_sentences: int) -> str:
    """The text without the sentences of the runs at the given places in that order."""
    found = list(sentences(text))
    bounds = run_bounds([n for _, _, n, _ in found], min_words, min_sentences)
    gone = {k for place in removed.tolist() for k in range(*bounds[place])}
    return "".join(text[a:b] for k, (a, b, *_) in enumerate(found) if k not in gone)


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 20,
    min_sentences: int = 2,
    into: str = "removed_chars",
) -> DataFrame:
    """The documents with later copies of repeated passages cut from their text.

    Adds a column, named by `into`, with the number of characters removed.
    """

    @F.pandas_udf("array<long>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([runs(text, min_words, min_sentences) for text in texts], dtype=object)

    # The sentences of a run follow from its place among the runs of its text, so they need not be shuffled.
    spread = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.posexplode(found(text_column)).alias("nth", "run")
    )
    spread = written(spread, "runs")  # read twice, hashed once
    place = F.struct("id", "text_hash", "nth")
    heads = spread.groupBy("run").agg(F.min(place).alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Kept apart from the join below, so that Spark can split the rows of a very frequent run there.
    heads = materialize(heads)
    # Most runs occur once; they need not be shuffled again.
    again = spread.where(hash_filter(heads, "run")("run"))
    later = again.join(heads, "run").where(~place.eqNullSafe(F.col("head")))
    # A document has at most two runs for each sentence.
    gone = later.groupBy(F.col("id").alias("id_"), F.col("text_hash").alias("hash_")).agg(
        F.collect_set("nth").alias("places_")
    )

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, places: pd.Series) -> pd.Series:
        rows = zip(texts, places, strict=True)
        return pd.Series([t if removed is None else cut(t, removed, min_words, min_sentences) for t, removed in rows], dtype=object)

    gone_ = free_name(docs.columns, "gone_")
    gone = gone.select(F.struct("*").alias(gone_))
    key = F.col(id_column).eqNullSafe(F.col(f"{gone_}.id_")) & (F.xxhash64(text_column) == F.col(f"{gone_}.hash_"))
    new = free_name(docs.columns, "new_")
    joined = docs.join(gone, key, "left").withColumn(new, shortened(text_column, f"{gone_}.places_"))
    removed = F.coalesce(F.length(text_column) - F.length(new), F.lit(0)).cast("long")
    return joined.withColumn(into, removed).withColumn(text_column, F.col(new)).drop(gone_, new)
