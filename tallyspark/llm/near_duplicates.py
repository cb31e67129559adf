"""Near-duplicate documents: a Jaccard similarity join on word n-grams.

1. Each text becomes the set of its runs of five words.  Texts with equal sets are
   one node, however many copies there are.
2. MinHash banding finds candidates: nodes that agree in a whole band of hashes
   meet under the band's value.  Each links to the least node there, so a frequent
   band gives as many links as it has nodes, not pairs.
3. Candidates that hang together form a group.  All pairs of a group are compared
   on their full n-gram sets.  Groups are cut into blocks, and pairs of blocks are
   compared in tasks of bounded size, which return sums and links, not pairs.
4. Verified links give the classes.

Words are separated by white space and compared in lower case.  A text of one to
four words has its whole word sequence as its only n-gram.  Texts that are null or
have no word are in no class with others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyspark.llm.components import components
from tallyspark.llm.tables import free_name
from tallyspark.session import materialize

#: Sizes of the tasks that compare sets: nodes, and bytes of n-gram hashes.
BLOCK_NODES, BLOCK_BYTES = 512, 16_000_000


def choose_bands(similarity: float, recall: float, max_hashes: int = 200) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds pairs of this similarity
    with at least this chance, within the number of hashes."""
    fitting = []
    for rows in range(1, max_hashes + 1):
        chance = similarity**rows
        bands = 1 if chance >= recall else math.ceil(math.log1p(-recall) / math.log1p(-chance))
        if bands * rows <= max_hashes:
            fitting.append((bands, rows))
    return max(fitting, key=lambda x: x[1])


def ngrams(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of words."""
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def band_values(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit value per band of MinHash values, distinct between bands."""
    random = np.random.default_rng(7)
    factor = random.integers(0, 2**32, (bands * rows, 1), np.uint32) | np.uint32(1)
    offset = random.integers(0, 2**32, (bands * rows, 1), np.uint32)
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, (low[start : start + 2048] * factor + offset).min(axis=1), out=least)
    value = np.arange(1, bands + 1, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        value = (value ^ column) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value.view(np.int64)


def _signatures(docs: DataFrame, id_column: str, text_column: str, bands: int, rows: int, n: int) -> DataFrame:
    """Per row: id, text_hash, node (the n-gram set) and band values; null node without words."""

    @F.pandas_udf("node binary, bands array<long>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            grams = ngrams(text, n)
            out.append((xxh3_128_digest(grams.tobytes()), band_values(grams, bands, rows)) if len(grams) else (None, None))
        return pd.DataFrame(out, columns=["node", "bands"])

    rows_ = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), signature(text_column).alias("s")
    )
    return materialize(rows_.select("id", "text_hash", "s.node", "s.bands"))


def _candidates(nodes: DataFrame) -> DataFrame:
    """Links (a, b) from each node to the least node with the same band value."""
    spread = nodes.select("node", F.explode("bands").alias("band"))
    heads = spread.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    return spread.join(heads, "band").select(F.col("node").alias("a"), F.col("head").alias("b"))


def _compare(unit: pd.DataFrame, similarity: float) -> Iterator[tuple[bytes, bytes, int]]:
    """(node, least linked node here, linked documents) for the pairs that this unit compares."""
    unit = unit.assign(grams=[frozenset(np.frombuffer(g, np.uint64).tolist()) for g in unit["grams"]])
    for _, group in unit.groupby("root", sort=False):
        group = group.assign(size=group["grams"].map(len)).sort_values("size", kind="stable")
        nodes, copies = group["node"].tolist(), group["copies"].tolist()
        grams, block = group["grams"].tolist(), group["block"].tolist()
        same = bool((group["i"] == group["j"]).iloc[0])
        links, parent = [0] * len(nodes), list(range(len(nodes)))

        def top(k: int, parent: list[int] = parent) -> int:
            while parent[k] != k:
                parent[k] = k = parent[parent[k]]
            return k

        for x, one in enumerate(grams):
            for y in range(x + 1, len(grams)):
                other = grams[y]
                if len(one) < similarity * len(other):
                    break  # all that follow are larger still
                if same or block[x] != block[y]:
                    common = len(one & other)
                    if common >= similarity * (len(one) + len(other) - common):
                        links[x] += copies[y]
                        links[y] += copies[x]
                        parent[top(x)] = top(y)
        least: dict[int, bytes] = {}
        for k, node in enumerate(nodes):
            least[top(k)] = min(node, least.get(top(k), node))
        yield from ((node, least[top(k)], links[k]) for k, node in enumerate(nodes) if links[k])


def _verified(sets: DataFrame, similarity: float) -> DataFrame:
    """Table (node, head, links) from all pairs of each group of candidates."""
    sizes = sets.groupBy("root").agg(F.count("*").alias("n"), F.sum(F.length("grams")).alias("bytes"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_NODES, F.col("bytes") / BLOCK_BYTES)).cast("int")
    sizes = sizes.select(F.col("root").alias("root_"), blocks.alias("blocks"), "bytes")
    # Groups of one block share tasks, as many as fit.
    tasks = 1 + (sizes.where("blocks = 1").agg(F.sum("bytes")).first()[0] or 0) // (BLOCK_BYTES // 4)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    partners = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.least(k, F.col("block")).alias("i"), F.greatest(k, F.col("block")).alias("j")),
    )
    spread = (
        sets.join(sizes, F.col("root") == F.col("root_"))
        .withColumn("block", own)
        .withColumn("pair", F.explode(partners))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.xxhash64("root")))
        .select("task", "pair.i", "pair.j", "root", "block", "node", "copies", "grams")
    )

    def compared(unit: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_compare(unit, similarity), columns=["node", "head", "links"])

    return spread.groupBy("task", "i", "j").applyInPandas(compared, "node binary, head binary, links long")


def classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = 0.8,
    n: int = 5,
    recall: float = 0.995,
) -> DataFrame:
    """One row per document: id, text_hash, class_node, class_id, n_links.

    `class_id` is the least id in the document's class; `n_links` counts the other
    documents whose similarity to it is at least `similarity`, exact copies included.
    Rows of one id and equal text are separate documents.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = _signatures(docs, id_column, text_column, bands, rows, n)
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("id", "text_hash")).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")
    )
    groups = components(_candidates(nodes))
    wanted = nodes.join(groups, "node").select(
        F.col("first.id").alias("id_"), F.col("first.text_hash").alias("hash_"), F.col("node").alias("node_"), "root", "copies"
    )

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([ngrams(text, n).tobytes() for text in texts])

    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    met = texts.join(wanted, F.col("id").eqNullSafe(F.col("id_")) & (F.col("text_hash") == F.col("hash_")))
    sets = materialize(
        met.dropDuplicates(["node_"]).select(F.col("node_").alias("node"), "root", "copies", packed("text").alias("grams"))
    )
    verified = materialize(_verified(sets, similarity))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(verified.select(F.col("node").alias("a"), F.col("head").alias("b")))
    found = nodes.select("node", "copies").join(links, "node", "left").join(roots, "node", "left")
    found = found.select(
        F.col("node").alias("node_"), F.coalesce("root", "node").alias("class_node"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    each = signed.drop("bands").join(found, F.col("node") == F.col("node_"), "left").drop("node_")
    each = materialize(each.select("id", "text_hash", "class_node", F.coalesce("n_links", F.lit(0)).alias("n_links")))
    least = each.where("class_node IS NOT NULL").groupBy("class_node").agg(F.min("id").alias("class_id"))
    least = least.select(F.col("class_node").alias("node_"), "class_id")
    return each.join(least, F.col("class_node") == F.col("node_"), "left").select(
        "id", "text_hash", "class_node", F.coalesce("class_id", "id").alias("class_id"), "n_links"
    )


def keep_one(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: float) -> DataFrame:
    """One document of each class, the one with the least id; columns unchanged.

    Documents without words are in no class and stay, repeated rows included.
    """
    found = classes(docs, id_column, text_column, **options).where("class_node IS NOT NULL")
    kept_ = free_name(docs.columns, "kept_")
    kept = found.groupBy("class_node").agg(F.min(F.struct("id", "text_hash")).alias(kept_)).select(kept_)
    hashed = F.xxhash64(text_column)
    no_words = ~F.coalesce(F.col(text_column), F.lit("")).rlike(r"(?U)[^\s\x1c-\x1f]")
    same = F.col(id_column).eqNullSafe(F.col(f"{kept_}.id")) & (hashed == F.col(f"{kept_}.text_hash"))
    first = docs.join(kept, same).dropDuplicates([id_column, text_column])
    return first.drop(kept_).unionByName(docs.where(no_words))
