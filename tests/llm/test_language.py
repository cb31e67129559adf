"""Languages of made-up texts are told apart, mixtures included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.language import fit, languages

SCHEMA = "doc_id long, text string, lang string, found string"
LETTERS = {"aa": "abdeklmo", "bb": "efgijrst", "cc": "häöuvwxyz"}  # of three made-up languages


def _text(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(2, 8))) for _ in range(words))


def test_held_out_texts_and_mixtures(spark):
    draw = random.Random(2)
    rows = [(k, _text(draw, lang, 40), lang, "x") for k in range(60) for lang in LETTERS]
    odd = [(900, None, "aa", "x"), (901, "text without language", None, "x"), (902, "", "bb", "x")]
    model = fit(spark.createDataFrame(rows + odd, SCHEMA))
    assert model[0] == sorted(LETTERS)
    mixed = _text(draw, "aa", 300) + " " + _text(draw, "cc", 100)
    new = [(k, _text(draw, lang, 12), lang, "x") for k in range(20) for lang in LETTERS]
    new += [(100, None, "und", "x"), (101, "", "und", "x"), (102, "12 + 3!", "und", "x"), (103, mixed, "aa", "x")]
    docs = spark.createDataFrame(new, SCHEMA)
    got = docs.select("doc_id", "lang", languages(F.col("text"), model, docs).alias("f")).collect()
    assert all(r["f"]["lang"] == r["lang"] and 0 <= r["f"]["score"] <= 1 for r in got)
    shares = next(r["f"]["shares"] for r in got if r["doc_id"] == 103)
    assert shares == pytest.approx({"aa": 0.75, "cc": 0.25}, abs=0.06)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, "x")], SCHEMA)
    row = docs.select(languages(F.col("text"), fit(docs), docs).alias("f")).first()
    assert (row["f"]["lang"], row["f"]["score"]) == ("und", 0.0)
