"""Rank all documents for each of many queries, by an index in strata of equal length.

A document scores by the terms it shares with the query: rare terms count more, further
occurrences of a term count less, and long documents need more of them (BM25 without
its constant factor, in whole numbers).  Length enters only through a rounded normaliser,
so documents of equal normaliser form a stratum, in which a term's impact depends on
its number of occurrences alone.

`build_index` writes the strata: each task groups its documents by normaliser and keeps,
for every term, the documents by falling number of occurrences.  `search` works out how
much each stratum can give a query at best, visits the strata with the highest bounds
first, and leaves out those that cannot reach the query's best documents so far.
All results are exact.

A term is a run of ASCII letters and digits and of any characters beyond ASCII, with A-Z in
lower case.  Nulls and texts without terms are found by no query; a query without terms finds
nothing.  Equal rows are ranked one by one, and documents without an id after others of equal
score.  Ids of documents are whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyspark.llm.benchmark_overlap import words_of
from tallyspark.llm.tables import free_name, written

# Terms ascending; `df` documents each; their occurrences and places in `ids`, by falling occurrences.
INDEX = "m long, ids array<long>, terms array<string>, df array<int>, tf array<int>, place array<int>"
LENGTH_SHARE = 50  # of 100: how much the length of a document counts
SATURATION = 20  # occurrences count half at 2 for a document of mean length
BLOCK = 256  # queries answered together
AT_ONCE = 512  # documents scored together
PART = 200_000  # postings sent on together
NO_ID = 2**63 - 1


class Size(NamedTuple):
    """Documents with at least one term, and all their terms."""

    documents: int
    terms: int


def normaliser(n: int, size: Size) -> int:
    return 100 - LENGTH_SHARE + (LENGTH_SHARE * n * size.documents // size.terms if size.terms else 0)


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What `tf` occurrences give in a document of normaliser `m`, below one million."""
    tf = tf.astype(np.int64)
    return 1_000_000_000 * tf // (1000 * tf + SATURATION * m)


def weight(df: int, size: Size) -> int:
    """The weight of a term that `df` documents hold."""
    return math.floor(1000 * math.log((2 * size.documents + 2) / (2 * df + 1)))


def strata(ids: np.ndarray, texts: Iterable[str | None], size: Size) -> Iterator[tuple]:
    """The documents grouped by normaliser, one index row each."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    terms, tfs, norms = [], [], []
    for text in texts:
        counts = Counter(words_of(text))
        terms.append(np.fromiter(map(number.__getitem__, counts), np.int32, len(counts)))
        tfs.append(np.fromiter(counts.values(), np.int32, len(counts)))
        norms.append(normaliser(int(tfs[-1].sum()), size))
    names = np.array([name.decode("utf-8", "replace") for name in number] + [""], object)
    norms = np.array(norms)
    by_norm = np.argsort(norms, kind="stable")
    for docs in np.split(by_norm, np.flatnonzero(np.diff(norms[by_norm])) + 1):
        term, tf = np.concatenate([terms[k] for k in docs]), np.concatenate([tfs[k] for k in docs])
        place = np.repeat(np.arange(len(docs), dtype=np.int32), [len(terms[k]) for k in docs])
        order = np.lexsort((-tf, term))
        held, df = np.unique(term, return_counts=True)
        yield int(norms[docs[0]]), ids[docs], names[held], df.astype(np.int32), tf[order], place[order]


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, Size]:
    """The written index over all documents and terms, and the size of the collection."""

    @F.pandas_udf("long")
    def n_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([len(words_of(text)) for text in texts], dtype="int64")

    counts = docs.select(n_terms(text_column).alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    size = Size(counts[0], counts[1] or 0)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.list_(pa.int32())
        types = {"m": pa.int64(), "ids": pa.list_(pa.int64()), "terms": pa.list_(pa.string()), "df": whole, "tf": whole, "place": whole}

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(zip(*rows, strict=True), types.values(), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], list(types))

        for batch in batches:
            rows, postings = [], 0
            # One text at a time is turned into words, and strata leave in small parts, to spare memory.
            for row in strata(batch["id"].to_numpy(), (text.as_py() for text in batch["text"]), size) if len(batch) else ():
                rows.append(row)
                postings += len(row[-1])
                if postings > PART:
                    yield packed(rows)
                    rows, postings = [], 0
            if rows:
                yield packed(rows)

    id_ = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id")
    return written(docs.select(id_, F.col(text_column).alias("text")).mapInArrow(indexed, INDEX), "search-index", group_mb=4), size


def document_counts(index: DataFrame, terms: list[str]) -> dict[str, int]:
    """How many documents hold each of the terms."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = pa.array(terms, pa.string()), np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            at = pc.fill_null(pc.index_in(batch["terms"].flatten(), wanted), len(terms))
            np.add.at(total, at.to_numpy(), batch["df"].flatten().to_numpy())
        yield pa.RecordBatch.from_pydict({"term": wanted, "df": pa.array(total[:-1])})

    found = index.select("terms", "df").mapInArrow(counted, "term string, df long")
    return {r["term"]: r["df"] for r in found.groupBy("term").agg(F.sum("df").alias("df")).collect()}


class Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, most: int) -> None:
        self.most = most
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(queries)  # a document must reach this score

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = np.append(self.query, query), np.append(self.id, ids), np.append(self.score, score)
        order = np.lexsort((ids, -score, query))
        first = np.searchsorted(query[order], query[order])
        rank = np.arange(len(order)) - first
        order, rank = order[rank < self.most], rank[rank < self.most]
        self.query, self.id, self.score = query[order], ids[order], score[order]
        last = rank == self.most - 1
        self.least[self.query[last]] = self.score[last]


def visit(batch: pa.RecordBatch, terms: pa.Array, weights: np.ndarray, best: Best) -> None:
    """Add what the strata of a batch hold to the best documents; `weights` has a row for each query.

    All products and sums are whole numbers below 2 ** 53, so floats hold them exactly.
    """
    m, ids = batch["m"].to_numpy(), batch["ids"].flatten().to_numpy()
    first_id = np.concatenate(([0], np.cumsum(batch["ids"].value_lengths().to_numpy())))
    df, tf, place = (batch[name].flatten().to_numpy() for name in ("df", "tf", "place"))
    stratum = np.repeat(np.arange(len(m)), batch["terms"].value_lengths().to_numpy())
    start = np.cumsum(df, dtype=np.int64) - df
    term = pc.fill_null(pc.index_in(batch["terms"].flatten(), terms), -1).to_numpy()
    df, start, stratum, term = (array[term >= 0] for array in (df, start, stratum, term))
    # The first posting of a term has its most occurrences.
    top = np.zeros((weights.shape[1], len(m)))
    top[term, stratum] = impact(tf[start], m[stratum])
    bounds = weights @ top
    order = np.argsort(-bounds.max(axis=0, initial=0), kind="stable")
    sizes = np.diff(first_id)[order]
    for part in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE)) + 1):
        reachable = bounds[:, part] >= best.least[:, None]
        part, queries = part[reachable.any(axis=0)], np.flatnonzero(reachable.any(axis=1))
        if not len(part):
            continue
        shift = np.full(len(m), -1)
        shift[part] = np.cumsum(np.diff(first_id)[part]) - np.diff(first_id)[part]
        lists = np.flatnonzero(shift[stratum] >= 0)
        posting = np.repeat(start[lists] - np.cumsum(df[lists]) + df[lists], df[lists]) + np.arange(df[lists].sum())
        of_list = np.repeat(lists, df[lists])
        # Postings lie by occurrences, so an impact is worked out once for each run of equal ones.
        heads = np.flatnonzero(np.diff(of_list, prepend=-1) | np.diff(tf[posting], prepend=-1))
        once = impact(tf[posting[heads]], m[stratum[of_list[heads]]])
        held, row = np.unique(term[of_list], return_inverse=True)
        impacts = np.zeros((len(held), int(np.diff(first_id)[part].sum())))
        impacts[row, shift[stratum[of_list]] + place[posting]] = np.repeat(once, np.diff(np.append(heads, len(posting))))
        scores = weights[np.ix_(queries, held)] @ impacts
        query, column = np.nonzero(scores >= best.least[queries, None])
        names = np.concatenate([ids[first_id[k] : first_id[k + 1]] for k in part])
        best.add(queries[query], names[column], scores[query, column].astype(np.int64))


def _answer(index: DataFrame, size: Size, queries: list[Row], most: int) -> DataFrame:
    """The best documents of each query, at most `most` from each task."""
    bags = [sorted({word.decode("utf-8", "replace") for word in words_of(text)}) for _, text in queries]
    terms = sorted(set().union(*bags))
    known = document_counts(index, terms)
    at = {term: k for k, term in enumerate(terms)}
    weights = np.zeros((len(queries), len(terms)))
    for row, bag in zip(weights, bags, strict=True):
        row[[at[term] for term in bag]] = [weight(known.get(term, 0), size) for term in bag]
    shared = index.sparkSession.sparkContext.broadcast((terms, weights, [None if key is None else str(key) for key, _ in queries]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, names = shared.value
        best, wanted = Best(len(names), most), pa.array(terms, pa.string())
        for batch in batches:
            visit(batch, wanted, weights, best)
        found = {"query": best.query, "name": pa.array([names[k] for k in best.query], pa.string()), "id": best.id, "score": best.score}
        yield pa.RecordBatch.from_pydict(found)

    return index.mapInArrow(searched, "query long, name string, id long, score long")


def search(
    index: DataFrame, size: Size, queries: DataFrame, id_column: str = "item_id", text_column: str = "text", most: int = 50
) -> DataFrame:
    """For each query its `most` highest-scoring documents: the query's id, rank, doc_id and score.

    Any number of queries is answered, some 256 at a time.
    """
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    block = free_name(queries.columns, "block_")
    dealt = queries.withColumn(block, F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)))
    found = []
    for k in range(blocks):
        rows = dealt.where(F.col(block) == k).select(id_column, text_column).collect()
        found.append(_answer(index, size, rows, most).withColumn("block", F.lit(k)))
    rows = reduce(DataFrame.unionByName, found)
    # Two steps, so that no task receives the finds of all others for a query.
    best_first = (F.desc("score"), F.asc("id"))
    for part in ([F.pmod(F.xxhash64("id"), F.lit(256))], []):
        rank = F.row_number().over(Window.partitionBy("block", "query", *part).orderBy(*best_first))
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= most)
    name = F.col("name").cast(queries.schema[id_column].dataType).alias(id_column)
    return rows.select(name, "rank", F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "score")
