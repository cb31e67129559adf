"""Toxicity of texts by a support vector machine with a subsequence string kernel.

Two strings are alike if they share subsequences of `LENGTH` letters, and gaps count
against them (Lodhi et al. 2002): an insult with inserted or missing characters, or
with another ending, stays close to the insult.  Nystroem landmarks turn the kernel
into a short vector per string, on which a linear machine is trained.

The strings are the words of sentences; letters that stand alone ("a b c") are read
as one word.  A sentence, and so a text, is as toxic as its worst word.  Labels come
per text.  A sentence of a toxic text is labelled toxic if it has a word that begins
as many toxic texts' words do and clean texts' words do not.

Null, empty and wordless texts get the score of a text with no telling word.  Equal texts get
equal scores, whatever their length; of equally toxic words the last in the alphabet is named.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT = "score double, worst string"
LENGTH, DECAY = 3, 0.6
WIDTH = 16  # longer words are read in overlapping parts of so many letters
CACHE = 500_000  # words that a worker remembers

SPACED = re.compile(r"(?<!\S)\w(?:[^\w\n]{1,2}\w){2,}(?!\S)")
MARKS = re.compile(r"[\W_]+")


def words(text: str | None) -> set[str]:
    """The distinct words of a text, each of at most WIDTH letters; NUL characters do not count."""
    lower = (text or "").lower().replace("\0", "")
    found = {w.strip(punctuation) for w in lower.split()}
    found.update(MARKS.sub("", m) for m in SPACED.findall(lower))
    for long in [w for w in found if len(w) > WIDTH]:
        found.discard(long)
        found.update(long[k : k + WIDTH] for k in range(0, len(long) - WIDTH // 2, WIDTH // 2))
    return found


def _codes(strings: list[str], width: int = WIDTH) -> np.ndarray:
    """Letters by position; 0 fills up short strings."""
    return np.array(strings, dtype=f"<U{width}").view(np.uint32).reshape(len(strings), width)


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Subsequence kernel of aligned or broadcast arrays (..., letters), not normalised."""
    shape = np.broadcast_shapes(left.shape[:-1], right.shape[:-1])
    n, m = left.shape[-1], right.shape[-1]
    same = [[(left[..., i] == right[..., j]) & (left[..., i] != 0) for j in range(m)] for i in range(n)]
    before = [[np.float32(1)] * (m + 1) for _ in range(n + 1)]
    total = np.zeros(shape, np.float32)
    for length in range(1, LENGTH + 1):
        now = [[np.float32(0)] * (m + 1) for _ in range(n + 1)]
        for i in range(length, n + 1):
            run = np.float32(0)
            for j in range(length, m + 1):
                match = same[i - 1][j - 1] * (before[i - 1][j - 1] * np.float32(DECAY**2))
                if length == LENGTH:
                    total += match
                else:
                    run = run * np.float32(DECAY) + match
                    now[i][j] = now[i - 1][j] * np.float32(DECAY) + run
        before = now
    return total


def _by_length(strings: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and letters of the strings of each length."""
    sizes = np.array([len(w) for w in strings])
    for size in np.unique(sizes[sizes >= LENGTH]):
        places = np.flatnonzero(sizes == size)
        for start in range(0, len(places), 4096):
            part = places[start : start + 4096]
            yield part, _codes([strings[k] for k in part], int(size))


def features(strings: list[str], landmarks: list[str]) -> np.ndarray:
    """The normalised kernel of each string with each landmark."""
    out = np.zeros((len(strings), len(landmarks)), np.float32)
    for column, codes in _by_length(landmarks):
        theirs = np.sqrt(kernel(codes, codes))
        for row, mine in _by_length(strings):
            own = np.sqrt(kernel(mine, mine))
            out[np.ix_(row, column)] = kernel(mine[:, None], codes[None]) / (own[:, None] * theirs)
    return out


class Model:
    """A trained machine.

    The sum over landmarks of weight times kernel is linear in the subsequences of a
    word, so it is kept as one table with a value for every subsequence of letters.
    """

    def __init__(self, landmarks: list[str], weights: np.ndarray, bias: float) -> None:
        self.bias, self.steep = bias, 6.0
        letters = sorted({ord(c) for word in landmarks for c in word})
        self.place = {code: k + 1 for k, code in enumerate(letters)}
        self.table = np.zeros((len(letters) + 1,) * LENGTH, np.float32)
        for word, weight in zip(landmarks, weights, strict=True):
            codes = [self.place[ord(c)] for c in word]
            own = _codes([word], len(word))
            norm = float(np.sqrt(kernel(own, own))[0])
            for picks in combinations(range(len(word)), LENGTH):
                at = tuple(codes[k] for k in picks)
                self.table[at] += weight / norm * DECAY ** (picks[-1] - picks[0] + 1)

    def margins(self, strings: list[str]) -> np.ndarray:
        """Signed distance of each word from the boundary, positive for insults."""
        out = np.full(len(strings), self.bias, np.float32)
        known = np.array(sorted(self.place), np.uint32)
        for rows, codes in _by_length(strings):
            at = np.searchsorted(known, codes).clip(max=max(0, len(known) - 1))
            at = np.where(known[at] == codes, at + 1, 0) if len(known) else np.zeros(codes.shape, int)
            total = np.zeros(len(rows), np.float32)
            for picks in combinations(range(codes.shape[1]), LENGTH):
                total += self.table[tuple(at[:, k] for k in picks)] * np.float32(DECAY ** (picks[-1] - picks[0] + 1))
            out[rows] += total / np.sqrt(kernel(codes, codes))
        return out


def telling_words(toxic: list[set[str]], clean: list[set[str]]) -> tuple[dict[str, int], list[str]]:
    """Words that explain toxic texts, found by their beginnings: how many more toxic than
    clean texts have each, and the most frequent word for each beginning.

    Each time the beginning (of 4 to 6 letters) or whole word is taken that most unexplained toxic
    texts have and few clean texts; it must be more than chance over all
    beginnings would give.
    """

    def beginnings(text: set[str]) -> set[str]:
        return {w[:k] for w in text for k in (4, 5, 6) if len(w) > k} | {f"{w} " for w in text if len(w) >= LENGTH}

    left = [beginnings(text) for text in toxic]
    common = Counter(b for text in clean for b in beginnings(text))
    counts, found = Counter(b for text in left for b in text), []
    prior = len(toxic) / max(1, len(toxic) + len(clean))
    least = max(3, math.log(100 * (1 + sum(n > 1 for n in counts.values()))) / -math.log(prior)) if 0 < prior < 1 else math.inf
    while counts:
        best = max(counts, key=lambda b: (counts[b] - 2 * common[b], len(b), b))
        if counts[best] < least or common[best] > 0.4 * counts[best]:
            break
        found.append(best)
        gone = [text for text in left if best in text]
        left = [text for text in left if best not in text]
        for text in gone:
            counts.subtract(text)
        counts = +counts
    known = set(found)
    told = Counter(w for text in toxic for w in text if not known.isdisjoint(beginnings({w})))
    told.subtract(w for text in clean for w in text if w in told)
    told = {w: n for w, n in sorted(told.items()) if n > 0}
    first = [max((w for w in told if f"{w} ".startswith(b)), key=lambda w: (told[w], w), default=None) for b in found]
    return told, [w for w in dict.fromkeys(first) if w]


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps on its support vectors."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        support = y * (x @ beta) < 1
        xs, ws = x[support], weight[support]
        new = np.linalg.solve((xs * ws[:, None]).T @ xs + ridge * np.eye(x.shape[1]), (xs * ws[:, None]).T @ y[support])
        if np.allclose(new, beta, atol=1e-7):
            break
        beta = new
    return beta


def train(toxic: list[str], clean: list[str], landmarks: int = 96) -> Model:
    """Fit the machine to labelled texts."""
    bags = [words(t) for t in toxic], [words(t) for t in clean]
    told, marks = telling_words(*bags)
    if not told:
        return Model([], np.zeros(0), -1.0)
    insults = list(told)
    others = sorted({w for text in bags[1] for w in text if len(w) >= LENGTH} - set(insults))
    draw = np.random.default_rng(2)
    rows = [others[k] for k in draw.permutation(len(others))[:2000]]
    # Landmarks: the main insults, clean words that share most with them, and others.
    marks = marks[: landmarks // 2]
    close = features(rows, marks).max(axis=1)
    near = [rows[k] for k in np.argsort(-close, kind="stable")[: landmarks // 4]]
    marks = list(dict.fromkeys([*marks, *near, *insults[:: len(insults) // landmarks + 1], *rows]))[:landmarks]
    often = np.sqrt(np.array(list(told.values())))
    values, vectors = np.linalg.eigh(features(marks, marks).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    good, bad = features(insults, marks) @ root, features(rows, marks) @ root
    for step in range(4):
        x = np.hstack((np.vstack((good, bad)), np.ones((len(good) + len(bad), 1))))
        size = [len(good), len(bad)]
        beta = _machine(x, np.repeat([1.0, -1.0], size), np.concatenate((often / often.sum(), np.full(size[1], 5 / size[1]))))
        model = Model(marks, root @ beta[:-1], float(beta[-1]))
        if step < 3:  # the clean words that come nearest join the training rows
            near = np.argsort(-model.margins(others), kind="stable")[:700]
            bad = np.vstack((bad, features([others[k] for k in near], marks) @ root))
    return _centred(model, *bags)


def _centred(model: Model, toxic: list[set[str]], clean: list[set[str]]) -> Model:
    """Move the boundary to where the worst words of toxic and clean texts part best."""
    every = sorted(set().union(*toxic, *clean))
    known = dict(zip(every, model.margins(every).tolist(), strict=True))
    worst = [max((known[w] for w in text), default=model.bias) for text in [*toxic, *clean]]
    order = np.argsort(worst, kind="stable")
    is_toxic = np.arange(len(worst))[order] < len(toxic)
    wrong = np.concatenate(([0], np.cumsum(is_toxic))) + np.concatenate((np.cumsum(~is_toxic[::-1])[::-1], [0]))
    cut = int(wrong.argmin())
    ranked = np.concatenate(([-2.0], np.array(worst)[order], [2.0]))
    model.bias -= float(ranked[cut] + ranked[cut + 1]) / 2
    return model


def fit(docs: DataFrame, labels: DataFrame, max_toxic: int = 1000, max_clean: int = 4000, landmarks: int = 96) -> Model:
    """Fit to a sample of labelled documents: `docs` has doc_id and text, `labels` doc_id and toxic (0 or 1).

    About `max_toxic` and `max_clean` labels are drawn by a hash of their ids, and only the texts of
    these are fetched; a smaller table is read whole.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, max_toxic / max(1, counts.get(1, 0))).otherwise(max_clean / max(1, counts.get(0, 0)))
    drawn = labels.where(draw < share).distinct()  # a few thousand ids
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").distinct().toPandas()
    rows = rows.sort_values(["toxic", "text"])
    return train(rows["text"][rows["toxic"] == 1].tolist(), rows["text"][rows["toxic"] == 0].tolist(), landmarks)


def score(text: Column, model: Model, docs: DataFrame) -> Column:
    """A struct column: score from 0 to 1, and the word that decided it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: dict[str, float] = {}

    @F.pandas_udf(RESULT)
    def scored(texts: pd.Series) -> pd.DataFrame:
        bags = [words(t) for t in texts]
        if len(known) > CACHE:
            known.clear()
        new = sorted({w for bag in bags for w in bag} - known.keys())
        known.update(zip(new, shared.value.margins(new).tolist(), strict=True))
        out = []
        for bag in bags:
            worst = max(bag, key=lambda w: (known[w], w), default=None)
            margin = known[worst] if bag else shared.value.bias
            out.append((1 / (1 + math.exp(-shared.value.steep * max(-50.0, min(50.0, margin)))), worst))
        return pd.DataFrame(out, columns=["score", "worst"])

    return scored(text)
