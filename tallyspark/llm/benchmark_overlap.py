"""Find passages of test questions and answers inside a corpus.

All word windows of the test items form one Aho-Corasick automaton (several for very many items).  Each
document is normalised to lower-case words with single blanks, scanned once,
and the hits are mapped back to places in the original text.

A word is a run of ASCII letters and digits and of any characters beyond
ASCII; only A-Z are lower-cased.  A window is `window` consecutive words of an
item; an item with fewer words, but at least one, is a window of its own.

Nulls and texts without words have no hits.  Items with equal text or equal id
are allowed: a window names every item that holds it.  An item without an id
marks words, but cannot be named.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import free_name, written

RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"

# Every byte as it counts for words: A-Z in lower case, digits and bytes of
# characters beyond ASCII as they are, all others as a blank.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def _joined(words: list[bytes]) -> str:
    """Words with a blank before and after each, one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def build_automaton(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton:
    """The automaton over all windows; a hit gives (words in the window, item ids)."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            part = words[start : start + window]
            ids = found.setdefault(_joined(part), (len(part), set()))[1]
            if item_id is not None:
                ids.add(item_id)
    automaton = ahocorasick.Automaton()
    for key, (length, ids) in found.items():
        automaton.add_word(key, (length, tuple(sorted(ids))))
    if found:
        automaton.make_automaton()
    return automaton


def _places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in characters of the original text."""
    raw = text.encode("utf-8", "replace")
    is_word = np.frombuffer(raw.translate(WORD_BYTES), np.uint8) != 0x20
    edge = np.diff(np.concatenate(([0], is_word.view(np.int8), [0])))
    # Characters begun before each byte: continuation bytes are 10xxxxxx.
    begun = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    return begun[np.flatnonzero(edge == 1)], begun[np.flatnonzero(edge == -1)]


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as character offsets of the original text, end exclusive."""
    starts, ends = _places(text)
    runs = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    first, last = np.flatnonzero(runs == 1), np.flatnonzero(runs == -1) - 1
    return [{"start": int(starts[a]), "end": int(ends[b])} for a, b in zip(first, last, strict=True)]


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """(words, hit words, items with a window here, hit passages) of one text."""
    words = words_of(text)
    if not words or not len(automaton):
        return len(words), 0, [], []
    joined = _joined(words)
    hits = list(automaton.iter(joined))
    if not hits:
        return len(words), 0, [], []
    blanks = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 0x20)
    hit = np.zeros(len(words), bool)
    items: set[str] = set()
    for end, (length, ids) in hits:
        last = int(np.searchsorted(blanks, end))
        hit[last - length : last] = True
        items.update(ids)
    return len(words), int(hit.sum()), sorted(items), _spans(text, hit)


def _scanned(text: Column, items: DataFrame, window: int) -> Column:
    """The result of `scan` for each text, with all of `items` (id, text) in one automaton."""
    shared = items.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])
    built: list[ahocorasick.Automaton] = []

    @F.pandas_udf(RESULT)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(build_automaton(shared.value, window))
        return pd.DataFrame(
            [scan(t, built[0]) for t in texts], columns=["n_words", "n_hit", "items", "spans"]
        )

    return scanned(text)


def _united(texts: pd.Series, one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    """The results of two automata for the same texts as if they were one."""
    out = []
    for text, a, b in zip(texts, one.itertuples(index=False), other.itertuples(index=False), strict=True):
        if not a.n_hit or not b.n_hit:
            out.append(tuple(a if a.n_hit else b))
            continue
        starts, _ = _places(text)
        hit = np.zeros(len(starts), bool)
        for span in [*a.spans, *b.spans]:
            hit[np.searchsorted(starts, span["start"]) : np.searchsorted(starts, span["end"])] = True
        out.append((a.n_words, int(hit.sum()), sorted({*a.items, *b.items}), _spans(text, hit)))
    return pd.DataFrame(out, columns=["n_words", "n_hit", "items", "spans"])


def with_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "item_id",
    item_text: str = "text",
    text_column: str = "text",
    window: int = 10,
    max_mb: float = 64,
    into: str = "overlap",
) -> DataFrame:
    """Add a struct column `into`: words, hit words, item ids and passages of each text.

    Workers hold one automaton, of about `max_mb` MB of item text.  A larger set of items is
    dealt to several automata; the documents then pass them one after the other and are written
    to the shared folder in between.  The result is the same.
    """
    items = items.select(F.col(id_column).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / (max_mb * 1_000_000)))
    if parts == 1:
        return docs.withColumn(into, _scanned(F.col(text_column), items, window))
    next_ = free_name([*docs.columns, into], "next_")
    united = F.pandas_udf(_united, RESULT)
    deal = F.pmod(F.xxhash64("id", "text"), F.lit(parts))
    for k in range(parts):
        docs = docs.withColumn(next_ if k else into, _scanned(F.col(text_column), items.where(deal == k), window))
        if k:
            docs = docs.withColumn(into, united(text_column, into, next_)).drop(next_)
        docs = written(docs, "overlap")
    return docs


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_column: str = "text", window: int = 10
) -> DataFrame:
    """The documents without any word window of a test item, columns unchanged."""
    into = free_name(docs.columns, "overlap")
    found = with_overlap(docs, items, text_column=text_column, window=window, into=into)
    return found.where(F.col(into)["n_hit"] == 0).drop(into)
