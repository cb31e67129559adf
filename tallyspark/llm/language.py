"""Which languages a text is written in, and in which proportions.

Character trigrams give each short piece of a text a likelihood under every
learned language.  Expectation-maximisation finds the proportions that explain
the pieces best, and the set of languages grows only while the likelihood gains
more than a penalty per language (as in the Bayesian information criterion).

Letters count in lower case; anything else counts as a gap.  A text that is null
or has no letter has no language ("und", score 0).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT = "lang string, score double, shares map<string,double>"
UNKNOWN = "und"
SLOTS = 1 << 16  # trigrams are hashed into so many slots
PIECE = 48  # trigrams in a piece
SLICE = 1 << 20  # a very long text is worked off in slices of so many characters
#: Trigrams of a piece overlap, so their likelihood says less than independent ones would.
TEMPER = 0.3


def _letters() -> np.ndarray:
    """For each UTF-16 unit its lower-case letter, or 0 if it is none."""
    table = np.zeros(1 << 16, np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
        elif 0xD800 <= code < 0xE000:  # halves of rarer letters and signs
            table[code] = code
    return table


LETTERS = _letters()


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


def slots(text: str) -> Iterator[np.ndarray]:
    """The hashed trigrams of a text, slice by slice, without those of gaps alone."""
    for start in range(0, len(text), SLICE):
        part = f" {text[start : start + SLICE]} ".encode("utf-16-le", "surrogatepass")
        codes = LETTERS[np.frombuffer(part, np.uint16)]
        mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
        yield (mixed >> np.uint32(16))[mixed != 0]


def count_slots(docs: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    """How often each trigram slot occurs in the texts of each language."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"], strict=True):
                total = totals.setdefault(lang, np.zeros(SLOTS, np.int64))
                for part in slots(text):
                    total += np.bincount(part, minlength=SLOTS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "slot": used, "n": total[used]})

    rows = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    parts = rows.mapInPandas(counted, "lang string, slot int, n long")
    return parts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-probabilities, from all given texts with a language.

    The counts have at most SLOTS rows per language, however many texts there are.
    """
    counts = count_slots(docs, text_column, lang_column).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((SLOTS, len(langs)), 0.5)
    place = {lang: k for k, lang in enumerate(langs)}
    table[counts["slot"], counts["lang"].map(place).astype(int)] += counts["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def _mixture(likelihood: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, float]:
    """Proportions of the columns by expectation-maximisation, and the log-likelihood."""
    top = likelihood.max(axis=1, keepdims=True)
    chance = np.exp(likelihood - top)
    shares, before = np.full(likelihood.shape[1], 1 / likelihood.shape[1]), -math.inf
    for _ in range(rounds):
        joint = chance * shares
        total = joint.sum(axis=1)
        now = float(np.log(total).sum())
        if now - before < 1e-3:
            break
        shares, before = (joint / total[:, None]).mean(axis=0), now
    return shares, now + float(top.sum())


def infer(text: str | None, langs: list[str], table: np.ndarray) -> tuple[str, float, dict[str, float]]:
    """(main language, score, proportions) of one text.

    The score is the main language's proportion times its chance against the
    runner-up on the whole text.
    """
    if not langs or not has_letter(text):
        return UNKNOWN, 0.0, {}
    sums = [np.add.reduceat(table[s], np.arange(0, len(s), PIECE), axis=0) for s in slots(text) if len(s)]
    pieces = np.concatenate(sums).astype(np.float64) * TEMPER
    alone = pieces.sum(axis=0)
    chosen = [int(alone.argmax())]
    shares, best = np.ones(1), float(alone[chosen[0]])
    penalty = 1.0 + 0.5 * math.log(len(pieces) + 1)
    # No mixture explains a piece better than its best language does.
    while len(chosen) < len(langs) and float(pieces.max(axis=1).sum()) - best > penalty:
        tried = [(*_mixture(pieces[:, [*chosen, k]]), k) for k in range(len(langs)) if k not in chosen]
        more, gained, k = max(tried, key=lambda t: t[1])
        if gained - best <= penalty:
            break
        chosen, shares, best = [*chosen, k], more, gained
    main = int(shares.argmax())
    others = np.delete(alone, chosen)
    lead = float(alone[chosen[main]] - others.max()) if len(others) else math.inf
    score = float(shares[main]) / (1 + math.exp(-max(-50.0, min(50.0, lead))))
    return langs[chosen[main]], score, {langs[k]: float(s) for k, s in zip(chosen, shares, strict=True)}


def languages(text: Column, model: tuple[list[str], np.ndarray], docs: DataFrame) -> Column:
    """A struct column: main language, score and proportions of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def inferred(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([infer(t, *shared.value) for t in texts], columns=["lang", "score", "shares"])

    return inferred(text)
