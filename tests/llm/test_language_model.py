"""Counts read back from the filter, and scores against sums worked out word by word."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import language_model
from tallyspark.llm.language_model import build_filter, corpus_scores, fit, read_counts, score, tokens

SCHEMA = "doc_id long, text string, score string"


def test_filter_keeps_the_order_of_magnitude():
    draw = np.random.default_rng(1)
    grams = draw.integers(0, 2**63, 20_000).astype(np.uint64)
    counts = draw.zipf(1.6, 10_000).clip(2, 1 << 40)
    packed = build_filter(grams[:10_000], counts)
    read = read_counts(grams, packed)
    level = np.floor(np.log2(counts))
    assert (read[:10_000] >= 2**level).all()  # nothing is lost
    assert (read[:10_000] > 2**level).mean() < 0.03  # and little is taken for more
    assert (read[10_000:] > 0).mean() < 0.03


def test_pairs_seen_once_are_known(spark):
    docs = spark.createDataFrame([(1, "red fox runs", "x"), (2, "blue owl sleeps", "x")], SCHEMA)
    model = fit(docs)
    new = spark.createDataFrame([(1, "red fox runs", "x"), (2, "red owl runs", "x")], SCHEMA)
    seen, mixed = (r["f"] for r in new.orderBy("doc_id").select(score(F.col("text"), model, new).alias("f")).collect())
    assert seen["base_score"] == pytest.approx(mixed["base_score"])
    # Of two texts, each begins with its first word once; every other pair follows its first word always.
    own = 2 / (8 + 7 + 1)
    end = 3 / (8 + 7 + 1)
    expected = math.log10(0.8 * own + 0.2 / 2) + 2 * math.log10(0.8 * own + 0.2) + math.log10(0.8 * end + 0.2)
    assert seen["score"] == pytest.approx(expected)
    assert seen["score"] > mixed["score"]


def test_chances_of_next_words_sum_to_at_most_one(spark):
    # Pairs seen 1, 2, 3 and 5 times.
    texts = ["red fox"] * 5 + ["red owl"] * 3 + ["red hen runs"] * 2 + ["red cat", "fox runs"]
    model = fit(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA))
    vocabulary = {word: tokens(word)[0] for text in texts for word in text.split()} | {"unseen": tokens("zebra")[0], "end": tokens("")[0]}
    for before in vocabulary.values():
        alone = model.score(np.array([before]), np.array([0]), 0.2)["score"][0]
        after = [model.score(np.array([before, word]), np.array([0]), 0.2)["score"][0] for word in vocabulary.values()]
        assert sum(10 ** (score - alone) for score in after) <= 1 + 1e-9


def test_base_score_and_word_order(spark):
    draw = random.Random(5)
    line = "the cat sat on the mat and The dog lay by the door".split()
    texts = [" ".join(line[k % 5 :] + draw.choices(line, k=k % 9)) for k in range(80)] + [None, "", "\x1cé \n x"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)
    model = fit(docs)

    def split(text: str | None) -> list:
        return [*(text or "").lower().split(" "), None] if text and "\n" not in text else [*(["\x1cé", "x"] if text else []), None]

    counts = Counter(w for t in texts for w in split(t))
    total = sum(counts.values())
    assert model.total == total
    new = [*texts, "the cat sat on the mat", "mat the on sat cat the", "unseen words"]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(new)], SCHEMA)
    got = [r["f"] for r in rows.orderBy("doc_id").select(score(F.col("text"), model, rows).alias("f")).collect()]
    for text, found in zip(new, got, strict=True):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in split(text))
        assert found["base_score"] == pytest.approx(base)
        assert found["n_tokens"] == len(split(text))
        assert found["n_known"] == sum(w in counts for w in split(text))
        assert math.isfinite(found["score"])
    assert got[-3]["score"] > got[-2]["score"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text", "x")], SCHEMA)
    found = docs.select(score(F.col("text"), fit(docs.limit(0)), docs).alias("f")).first()["f"]
    assert (found["n_tokens"], found["n_known"], found["base_score"]) == (3, 0, 0.0)


def test_a_corpus_is_scored_without_gathering_its_words(spark, monkeypatch):
    """Each score equals that of a model held in one place, which the driver must not build."""
    draw = random.Random(3)
    texts = [" ".join(draw.choices("the cat sat on a mat and Dogs lay by doors".split(), k=draw.randrange(30))) + f" w{k % 37}" for k in range(300)] + [None, "", None]
    docs = spark.createDataFrame([(k // 2, t, "x") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    learn = F.col("doc_id") % 3 != 0
    model = fit(docs.where(learn))
    want = docs.select("doc_id", score(F.col("text"), model, docs).alias("f")).select("doc_id", "f.*").collect()
    monkeypatch.setattr(language_model, "fit", None)
    monkeypatch.setattr(language_model, "PIECE", 100)
    found = corpus_scores(docs, learn)
    assert {r["train_tokens"] for r in found.collect()} == {model.total}
    got = found.drop("train_tokens").collect()
    assert len(got) == len(texts)
    for a, b in zip(sorted(got), sorted(want), strict=True):
        assert tuple(a) == pytest.approx(tuple(b))


def test_corpus_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text", "x")], SCHEMA)
    found = corpus_scores(docs, F.lit(False)).first()
    assert (found["n_tokens"], found["n_known"], found["train_tokens"], found["base_score"]) == (3, 0, 0, 0.0)
    assert corpus_scores(docs.limit(0), F.lit(True)).count() == 0
