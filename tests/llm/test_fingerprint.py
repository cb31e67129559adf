"""Fingerprints of equal, edited and different texts."""

from __future__ import annotations

import random
from collections import Counter

from tallyspark.llm.fingerprint import add_fingerprint, band, likeness, with_next

SCHEMA = "doc_id long, text string, extra string"


def _docs(spark, texts: list[str | None]):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)


def test_likeness_of_equal_edited_and_other_texts(spark):
    draw = random.Random(6)
    vocabulary = [f"term{k}" for k in range(400)]
    texts: list[str | None] = [" ".join(draw.choices(vocabulary, k=60)) for _ in range(200)]
    texts += [texts[0], texts[0].replace(texts[0].split()[3], "other"), None, "", "\t "]
    docs = _docs(spark, texts)
    lexicon = band(docs, least=0.02, most=0.5)
    shares = Counter(w for t in texts for w in set((t or "").split()))
    assert len(lexicon) == sum(0.02 * len(texts) <= n <= 0.5 * len(texts) for n in shares.values())
    marked = add_fingerprint(docs, "text", lexicon, "print")
    assert marked.columns == [*docs.columns, "print"]
    prints = {r["doc_id"]: r["print"] for r in marked.collect()}
    assert prints[200] == prints[0]
    assert prints[202] == prints[203] == prints[204]
    pairs = spark.createDataFrame([(prints[a], prints[b]) for a, b in ((0, 200), (0, 201), (0, 1), (202, 0))], "a string, b string")
    same, edited, other, empty = [r[0] for r in pairs.select(likeness("a", "b")).collect()]
    assert same == 1.0
    assert edited > 0.8
    assert other < 0.3
    assert empty < 0.1


def test_next_document_by_id(spark):
    ids = random.Random(7).sample(range(-500, 5000), 300)
    docs = spark.createDataFrame([(k, f"t{k}") for k in ids], "doc_id long, text string")
    got = {r["doc_id"]: r["next"]["text"] for r in with_next(docs, "doc_id", ["text"]).collect()}
    order = sorted(ids)
    assert got == {a: f"t{b}" for a, b in zip(order, [*order[1:], order[0]], strict=True)}


def test_one_row_and_none(spark):
    docs = _docs(spark, ["alone"])
    assert with_next(docs, "doc_id", ["text"]).first()["next"]["text"] == "alone"
    assert with_next(docs.limit(0), "doc_id", ["text"]).count() == 0
    assert band(docs.limit(0)) == []


def test_texts_without_telling_terms_stay_near_after_an_edit(spark):
    words = [f"own{k}" for k in range(40)]
    docs = _docs(spark, [" ".join(words), " ".join(["changed", *words[1:]]), "quite another text", "", None])
    rows = add_fingerprint(docs, "text", [], "print").orderBy("doc_id").collect()
    prints = [r["print"] for r in rows]
    pairs = spark.createDataFrame([(prints[0], prints[1]), (prints[0], prints[2]), (prints[3], prints[4])], "a string, b string")
    edited, other, empty = [r[0] for r in pairs.select(likeness("a", "b")).collect()]
    assert 0.8 < edited < 1.0 and other < 0.1 and empty == 1.0


def test_columns_of_any_name_stay(spark):
    docs = _docs(spark, ["a b", "c d", "a d"])
    extra = {name: "kept" for name in ("at", "at_", "terms", "terms_", "print_terms", "next")}
    for name, value in extra.items():
        docs = docs.selectExpr("*", f"'{value}' AS `{name}`")
    marked = with_next(add_fingerprint(docs, "text", [], "print"), "doc_id", ["text"], into="following")
    assert marked.columns == [*docs.columns, "print", "following"]
    rows = marked.orderBy("doc_id").collect()
    assert [r["following"]["text"] for r in rows] == ["c d", "a d", "a b"]
    assert all(r[name] == value for r in rows for name, value in extra.items())


def test_next_of_equal_and_null_ids(spark):
    """Every document follows exactly one other, whatever the ids; large ones are no exact doubles."""
    ids = [None, None, 3, 3, 3, 7, -2, *(2**62 + 3 * k for k in range(40))]
    docs = spark.createDataFrame([(k, f"t{n}") for n, k in enumerate(ids)], "doc_id long, text string")
    rows = with_next(docs, "doc_id", ["doc_id", "text"]).collect()
    assert sorted(r["text"] for r in rows) == sorted(r["next"]["text"] for r in rows) == sorted(f"t{n}" for n in range(len(ids)))
