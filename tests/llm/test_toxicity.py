"""The subsequence kernel, and a machine trained on made-up insults."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.toxicity import DECAY, LENGTH, Model, features, fit, kernel, score, train

INSULTS = ("grumblot", "snarfwit", "plonkhead")  # made up for the test
SCHEMA = "doc_id long, text string, toxic int, score string"


def _brute(one: str, other: str) -> float:
    def picks(word: str) -> list[tuple[str, float]]:
        return [("".join(word[k] for k in p), DECAY ** (p[-1] - p[0] + 1)) for p in combinations(range(len(word)), LENGTH)]

    return sum(a * b for s, a in picks(one) for t, b in picks(other) if s == t)


def test_kernel_sums_all_common_subsequences():
    for one, other in [("grumblot", "grxumblt"), ("aaaa", "aaa"), ("abc", "xyz")]:
        codes = [np.array([list(map(ord, w))], np.uint32) for w in (one, other)]
        assert kernel(*codes)[0] == pytest.approx(_brute(one, other), rel=1e-4)


def test_table_of_subsequences_equals_the_sum_over_landmarks():
    marks, weights = ["grumblot", "meadow"], np.array([0.7, -0.4])
    strings = ["grumbelot", "meadows", "ox", "other"]
    expected = features(strings, marks) @ weights + 0.1
    assert Model(marks, weights, 0.1).margins(strings) == pytest.approx(expected, abs=1e-5)


def test_held_out_texts_with_changed_insults(spark):
    draw = random.Random(3)
    plain = ["".join(draw.choices("abcdefghiklmnoprstuw", k=draw.randint(3, 9))) for _ in range(300)]

    def text(insult: str | None) -> str:
        words = draw.choices(plain, k=40)
        return " ".join([*words[:20], *([insult] if insult else []), *words[20:]])

    rows = [(k, text(INSULTS[k % 3] if k % 4 == 0 else None), int(k % 4 == 0), "x") for k in range(400)]
    rows += [(900, None, 0, "x"), (901, "unlabelled", None, "x"), rows[0]]
    labelled = spark.createDataFrame(rows, SCHEMA)
    model = fit(labelled, labelled)
    changed = ["grumblot", "GRUMBLOT!", "grum.blot", "snarrfwit", "plonk-head", "p l o n k h e a d", "snarfwits"]
    new = [(k, text(w), 1, "x") for k, w in enumerate(changed)] + [(100 + k, text(None), 0, "x") for k in range(60)]
    new += [(200, None, 0, "x"), (201, "", 0, "x"), (202, " ?!", 0, "x"), (203, "a\0b \0\0\0 \0c\0", 0, "x")]
    new += [(204, " ".join(plain) * 500, 0, "x")]
    docs = spark.createDataFrame(new, SCHEMA)
    got = docs.select("toxic", "text", score(F.col("text"), model, docs).alias("f")).collect()
    assert all(0 <= r["f"]["score"] <= 1 for r in got)
    wrong = [r for r in got if (r["f"]["score"] >= 0.5) != bool(r["toxic"])]
    assert len(wrong) <= 2, wrong


def test_insults_of_three_letters():
    draw = random.Random(4)
    plain = ["".join(draw.choices("abcdefghiklmnoprstuw", k=draw.randint(3, 9))) for _ in range(300)]
    clean = [" ".join(draw.choices(plain, k=30)) for _ in range(200)]
    toxic = [f"{text} vyx" for text in clean[:60]]  # an insult made up for the test
    model = train(toxic, clean[60:])
    insult, *others = model.margins(["vyx", *plain])
    assert insult > max(others)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a text", None, "x")], SCHEMA)
    assert docs.select(score(F.col("text"), fit(docs, docs), docs).alias("f")).first()["f"]["score"] < 0.5
    assert docs.limit(0).select(score(F.col("text"), fit(docs, docs), docs)).count() == 0
