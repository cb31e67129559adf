"""Draw documents that resemble a target text collection.

Features are runs of consecutive words, hashed into a fixed number of buckets.  What
a bucket gains is the logarithm of its share in the target over its share in the
corpus; a document weighs the sum over its features.  Random noise of the Gumbel
distribution turns the highest scores into a sample without replacement, drawn in
proportion to the weights (Xie et al. 2023).  The noise depends on the seed and the
id alone, so reruns agree.

Nulls and texts without words have no features and weigh nothing; they are drawn
only if `min_words` is 0.  Equal rows are drawn one by one.  The result has one row
for each row of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.benchmark_overlap import words_of
from tallyspark.llm.radix import ranked
from tallyspark.llm.tables import written

CACHE = 500_000  # features whose bucket a worker remembers


class Buckets(dict):
    """The bucket of each feature, worked out when first asked for."""

    def __init__(self, size: int, longest: int) -> None:
        self.size, self.longest = size, longest

    def __missing__(self, feature: bytes) -> int:
        if len(self) > CACHE:
            self.clear()
        self[feature] = bucket = crc32(feature) % self.size
        return bucket

    def of(self, words: list[bytes]) -> np.ndarray:
        """The buckets of all runs of 1 to `longest` words."""
        runs = [words] + [
            [b" ".join(words[k : k + n]) for k in range(len(words) - n + 1)] for n in range(2, self.longest + 1)
        ]
        return np.array([self[feature] for run in runs for feature in run], np.int64)


def bucket_counts(texts: DataFrame, text_column: str, size: int, longest: int) -> np.ndarray:
    """How many features of all texts lie in each bucket."""

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = Buckets(size, longest), np.zeros(size, np.int64)
        for part in parts:
            for text in part["text"]:
                total += np.bincount(known.of(words_of(text)), minlength=size)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    found = texts.select(F.col(text_column).alias("text")).mapInPandas(counted, "bucket long, n long")
    counts = np.zeros(size, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most `size` rows
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of the target's share over the corpus's, one added to each count."""
    size, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (in_corpus + size) / ((s + 1) * (in_target + size)))) for s, t in pairs], np.int64
    )


def noise(id_column: str, seed: int) -> Column:
    """1000 times a draw from the Gumbel distribution, from a hash of the id; null counts as empty."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text: str = "text",
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Features, weight, score and rank of each document; the rank is null where it was not drawn.

    Of the documents with at least `min_words` words, `percent` in a hundred are drawn, those with
    the highest scores; of equal ones, those with the smaller id (a whole number).
    """
    gains = bucket_gains(
        bucket_counts(docs, text_column, buckets, longest), bucket_counts(target, target_text, buckets, longest)
    )
    known = Buckets(buckets, longest)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            found = known.of(words)
            rows.append((len(words), len(found), int(gains[found].sum())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("id"), weighed(text_column).alias("found")).select("id", "found.*")
    rows = written(rows.withColumn("score", F.col("weight") + noise("id", seed)), "scores")
    long_enough = F.col("n_words") >= min_words
    drawn = rows.where(long_enough).count() * percent // 100
    order = ranked(rows.where(long_enough).withColumn("least", -F.col("score")), ["least", "id"]).drop("least")
    order = order.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return order.unionByName(rows.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")
