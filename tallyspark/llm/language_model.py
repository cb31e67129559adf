"""Score texts with an n-gram language model kept in a log-frequency Bloom filter.

Word pairs are counted over all training texts.  A pair seen c times enters the filter
under the levels 0 to log2(c); a worker reads a count back by asking for one level after
the other until one is missing (Talbot and Osborne 2007).  The probability of a word mixes
the pair's share with the word's own smoothed share, so that unseen pairs and words keep a
chance.  Counts are read as the least that their level allows, so the chances of all next
words sum to at most 1, but for pairs that the filter wrongly takes for seen.

Words are separated by ASCII white space and A-Z are lower-cased; each text ends with an
end mark, which counts as a word and also stands before the first word.  Null counts as an
empty text.

:func:`corpus_scores` learns from a corpus and scores it, whatever its size.  Texts are packed in
pieces; each piece sends its distinct words and pairs to the parts of the model that know
them, and gets their counts back.  Neither the driver nor any task holds the whole model.

:func:`fit` and :func:`score` are for models that one machine can hold: the filter (about 10 bits
per level) and the words' own counts (12 bytes each) go to every worker.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyspark.llm.tables import written

RESULT = "n_tokens long, n_known long, base_score double, score double"
END = np.uint64(0x5EED)  # the hash of the end mark
BITS, PROBES = 10, 5  # bits per entry of the filter, and how many of them an entry sets
PIECE = 2_000_000  # words worked off at once
MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter((*map(xxh3_64_intdigest, words), END), np.uint64, len(words) + 1)


def pairs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes of each word with the one before it; `texts` are the places where texts start."""
    before = np.roll(words, 1)
    before[texts] = END
    return _pair(before, words)


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (before * MIX + words) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _pieces(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of several texts in a row, and where each text starts."""
    held, size = [], 0
    for text in texts:
        held.append(tokens(text))
        size += len(held[-1])
        if size >= PIECE:
            yield np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])


def _parts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash, in the narrowest type, which is sorted fastest."""
    return (hashes % np.uint64(parts)).astype(np.min_scalar_type(parts))


def _dealt(hashes: np.ndarray, parts: int) -> list[np.ndarray]:
    """For each part, where its hashes stand."""
    part = _parts(hashes, parts)
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, parts)))


def _places(grams: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits of each pair at a level, in a filter of `size` bits."""
    one = (grams ^ np.uint64(level)) * MIX
    one ^= one >> np.uint64(31)
    two = (one * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    for _ in range(PROBES):
        one = one + two
        yield (one >> np.uint64(20)) % np.uint64(size)


def build_filter(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter of bits that holds every pair with the magnitude of its count."""
    levels = np.frexp(counts.astype(np.float64))[1] - 1
    size = max(64, int((levels + 1).sum()) * BITS // 8 * 8)
    bits = np.zeros(size, bool)
    for level in range(int(levels.max(initial=-1)) + 1):
        for place in _places(grams[levels >= level], level, size):
            bits[place] = True
    return np.packbits(bits)


def read_counts(grams: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """The least count that the level of each pair allows; 0 if unseen."""
    found, left, level = np.zeros(len(grams)), np.arange(len(grams)), 0
    while len(left):
        held = np.ones(len(left), bool)
        for place in _places(grams[left], level, len(packed) * 8):
            held &= (packed[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1
        left = left[held]
        found[left] = 2.0**level
        level += 1
    return found


@dataclass
class Model:
    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    filters: list[np.ndarray]  # one per part of the pairs
    total: int

    def score(self, words: np.ndarray, texts: np.ndarray, share: float) -> pd.DataFrame:
        # Looked up in order, the words need few parts of the large table at a time.
        every, places = np.unique(words, return_inverse=True)
        at = np.searchsorted(self.words, every).clip(max=max(0, len(self.words) - 1))
        count = np.where(self.words[at] == every, self.counts[at], 0)[places] if len(self.words) else np.zeros(len(words))
        own = (count + 1) / (self.total + len(self.words) + 1)
        before = np.roll(count, 1)
        before[texts] = self.counts[np.searchsorted(self.words, END)] if len(self.words) else 0
        grams = pairs(words, texts)
        both = np.zeros(len(grams))
        for k, rows in enumerate(_dealt(grams, len(self.filters))):
            both[rows] = read_counts(grams[rows], self.filters[k])
        mixed = (1 - share) * own + share * np.minimum(1, both / np.maximum(before, 1))
        sizes = np.diff([*texts, len(words)])
        return pd.DataFrame({
            "n_tokens": sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), texts),
            "base_score": np.add.reduceat(np.log10(own), texts),
            "score": np.add.reduceat(np.log10(mixed), texts),
        })


def _summed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, places = np.unique(np.concatenate(hashes), return_inverse=True)
    return every, np.bincount(places, np.concatenate(counts), len(every)).astype(np.int64)


def fit(docs: DataFrame, text_column: str = "text") -> Model:
    """Count words and word pairs over all given texts.

    Counts travel in packed parts, dealt by hash; there are four parts per shuffle
    partition, so parts stay small if the number of partitions follows the input.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for words, texts in _pieces(frame["text"]):
                for kind, hashes in enumerate((words, pairs(words, texts))):
                    every, counts = np.unique(hashes, return_counts=True)
                    yield pd.DataFrame(
                        [(k, kind, every[r].tobytes(), counts[r].astype(np.uint32).tobytes()) for k, r in enumerate(_dealt(every, parts))],
                        columns=["part", "kind", "hashes", "counts"],
                    )

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for kind in (0, 1):
            rows = group[group["kind"] == kind]
            every, counts = _summed([np.frombuffer(b, np.uint64) for b in rows["hashes"]], [np.frombuffer(b, np.uint32) for b in rows["counts"]])
            out.append((every, counts))
        (words, counts), (grams, often) = out
        packed = build_filter(grams, often)
        return pd.DataFrame([(int(group["part"].iloc[0]), words.tobytes(), counts.tobytes(), packed.tobytes())], columns=["part", "words", "counts", "filter"])

    packed = docs.select(F.col(text_column).alias("text")).mapInPandas(counted, "part int, kind int, hashes binary, counts binary")
    rows = packed.groupBy("part").applyInPandas(merged, "part int, words binary, counts binary, filter binary").collect()
    filters = [np.zeros(8, np.uint8)] * parts
    for row in rows:
        filters[row["part"]] = np.frombuffer(row["filter"], np.uint8)
    words = np.concatenate([np.frombuffer(r["words"], np.uint64) for r in rows] or [np.empty(0, np.uint64)])
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows] or [np.empty(0, np.int64)])
    order = np.argsort(words)
    return Model(words[order], counts[order], filters, int(counts.sum()))


def score(text: Column, model: Model, docs: DataFrame, share: float = 0.2) -> Column:
    """A struct column: words, known words, log10 chance by words alone and by the model.

    `share` is the weight of word pairs in the mixture.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([shared.value.score(*piece, share) for piece in _pieces(texts)], ignore_index=True)

    return scored(text)


class Piece:
    """Several texts as numbers: `words` are the distinct hashes, `places` the word at each place."""

    def __init__(self, words: bytes, places: bytes, texts: bytes):
        self.words = np.frombuffer(words, np.uint64)
        self.places = np.frombuffer(zlib.decompress(places), np.uint32).astype(np.int64)
        self.texts = np.frombuffer(texts, np.int64)  # where texts start
        self.sizes = np.diff([*self.texts, len(self.places)])
        before = np.roll(self.places, 1)
        before[self.texts] = np.searchsorted(self.words, END)
        distinct, self.pair_places = np.unique(before * len(self.words) + self.places, return_inverse=True)
        self.first, self.second = np.divmod(distinct, len(self.words))
        self.pairs = _pair(self.words[self.first], self.words[self.second])


def _packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per piece: ids and roles of its texts, and the texts as numbers."""
    number = TaskContext.get().partitionId() << 32
    for frame in frames:
        done = 0
        for words, texts in _pieces(frame["text"]):
            own = frame.iloc[done : done + len(texts)]
            every, places = np.unique(words, return_inverse=True)
            row = (number, list(own["id"]), list(own["learn"]), every.tobytes(), zlib.compress(places.astype(np.uint32).tobytes(), 1), texts.astype(np.int64).tobytes())
            yield pd.DataFrame([row], columns=["piece", "ids", "learn", "words", "places", "texts"])
            number, done = number + 1, done + len(texts)


def _answered(asked: pd.DataFrame) -> pd.DataFrame:
    """Build one part of the model from what all pieces count, and tell each piece what the part knows."""

    def merged(kind: str) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        hashes = [np.frombuffer(b, np.uint64) for b in asked[kind]]
        every, places = np.unique(np.concatenate(hashes), return_inverse=True)
        often = np.concatenate([np.frombuffer(b, np.uint32) for b in asked[f"{kind}_often"]])
        return every, np.bincount(places, often, len(every)).astype(np.int64), np.split(places, np.cumsum([*map(len, hashes)])[:-1])

    _, often, word_places = merged("words")
    grams, pairs_often, pair_places = merged("pairs")
    seen = pairs_often > 0
    levels = np.frexp(read_counts(grams, build_filter(grams[seen], pairs_often[seen])))[1].astype(np.uint8)
    first = np.arange(len(asked)) == 0
    return pd.DataFrame({
        "piece": asked["piece"].to_numpy(),
        "part": asked["part"].to_numpy(),
        "counts": [often[at].tobytes() for at in word_places],
        "levels": [levels[at].tobytes() for at in pair_places],
        # Sizes of the part, told once.
        "total": first * int(often.sum()),
        "vocabulary": first * int((often > 0).sum()),
    })


def corpus_scores(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", share: float = 0.2) -> DataFrame:
    """Score every text under a model of those for which `learn` is true.

    Returns one row per row of `docs`: its id, n_tokens, n_known, train_tokens, base_score (log10 chance
    by words alone) and score (by the model).  `share` is the weight of word pairs in the mixture.
    The model has four parts per shuffle partition, so parts stay small if the number of
    partitions follows the input.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).cast("string").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_column).alias("text"))
    packed = rows.mapInPandas(_packed, "piece long, ids array<string>, learn array<boolean>, words binary, places binary, texts binary")
    pieces = written(packed, "texts_as_numbers", group_mb=16)

    def asked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                piece = Piece(row.words, row.places, row.texts)
                learned = np.repeat(np.array(row.learn, float), piece.sizes)
                often = np.bincount(piece.places, learned, len(piece.words)).astype(np.uint32)
                pairs_often = np.bincount(piece.pair_places, learned, len(piece.pairs)).astype(np.uint32)
                dealt = enumerate(zip(_dealt(piece.words, parts), _dealt(piece.pairs, parts), strict=True))
                yield pd.DataFrame(
                    [
                        (row.piece, k, piece.words[w].tobytes(), often[w].tobytes(), piece.pairs[p].tobytes(), pairs_often[p].tobytes())
                        for k, (w, p) in dealt
                        if len(w) or len(p)
                    ],
                    columns=["piece", "part", "words", "words_often", "pairs", "pairs_often"],
                )

    questions = pieces.select("piece", "learn", "words", "places", "texts").mapInPandas(
        asked, "piece long, part int, words binary, words_often binary, pairs binary, pairs_often binary"
    )
    answers = questions.groupBy("part").applyInPandas(_answered, "piece long, part int, counts binary, levels binary, total long, vocabulary long")
    answers = written(answers, "word_counts", group_mb=16)
    total, vocabulary = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("vocabulary"), F.lit(0))).first()

    def scored(packed: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        row = packed.iloc[0]
        piece = Piece(row["words"], row["places"], row["texts"])
        count, level = np.zeros(len(piece.words)), np.zeros(len(piece.pairs), np.int64)
        of_words, of_pairs = _dealt(piece.words, parts), _dealt(piece.pairs, parts)
        for k, counts, levels in zip(known["part"], known["counts"], known["levels"], strict=True):
            count[of_words[k]] = np.frombuffer(counts, np.int64)
            level[of_pairs[k]] = np.frombuffer(levels, np.uint8)
        own = (count + 1) / (total + vocabulary + 1)
        both = np.where(level > 0, 2.0 ** (level - 1), 0)
        mixed = (1 - share) * own[piece.second] + share * np.minimum(1, both / np.maximum(count[piece.first], 1))
        return pd.DataFrame({
            "id": list(row["ids"]),
            "n_tokens": piece.sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64)[piece.places], piece.texts),
            "base_score": np.add.reduceat(np.log10(own)[piece.places], piece.texts),
            "score": np.add.reduceat(np.log10(mixed)[piece.pair_places], piece.texts),
        })

    told = answers.select("piece", "part", "counts", "levels").groupBy("piece")
    found = pieces.drop("learn").groupBy("piece").cogroup(told).applyInPandas(scored, f"id string, {RESULT}")
    return found.select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
