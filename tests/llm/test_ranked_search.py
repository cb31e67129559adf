"""The best documents equal those of scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tallyspark.llm import ranked_search
from tallyspark.llm.ranked_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, rank int"
ITEMS = "item_id string, text string, score int"


def _terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _expected(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    bags = [(doc_id, _terms(text)) for doc_id, text, _ in docs]
    n = sum(1 for _, bag in bags if bag)
    total = sum(bag.total() for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    out = []
    for item_id, text, _ in items:
        found = []
        for doc_id, bag in bags:
            m = 50 + 50 * bag.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                for t in _terms(text)
                if t in bag
            )
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, k + 1, f[3], -f[0]) for k, f in enumerate(sorted(found)[:most])]
    return sorted(out, key=str)


@pytest.mark.parametrize(("most", "at_once"), [(50, 1024), (3, 8)])
def test_equals_scoring_every_document(spark, monkeypatch, most, at_once):
    monkeypatch.setattr(ranked_search, "BLOCK", 7)  # so that several blocks of queries are answered
    monkeypatch.setattr(ranked_search, "AT_ONCE", at_once)
    draw = random.Random(5)
    vocabulary = ["the", "The", "Ärger", "4x", "a_b", *(f"w{k}" for k in range(200))]
    shares = [60, 40, 5, 5, 5, *(200 / (k + 5) for k in range(200))]
    texts = [" ".join(draw.choices(vocabulary, shares, k=draw.choice([3, 20, 20, 20, 60]))) for _ in range(300)]
    texts += [None, "", "?!", texts[5], texts[5], "the " * 30_000 + "w7"]
    docs = [(k, text, 1) for k, text in enumerate(texts)] + [(None, texts[5], 1), (7, texts[7], 1)]
    items = [(f"i{k}", " ".join(draw.choices(vocabulary, shares, k=12)), 1) for k in range(20)]
    items += [("none", None, 1), ("blank", ".", 1), ("unseen", "zebra", 1), ("twin", texts[5], 1)]
    index, size = build_index(spark.createDataFrame(docs, DOCS).repartition(5))
    got = search(index, size, spark.createDataFrame(items, ITEMS), most=most)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == _expected(docs, items, most)


def test_no_documents_and_no_queries(spark):
    docs, items = spark.createDataFrame([(1, "sun", 1)], DOCS), spark.createDataFrame([("a", "sun", 1)], ITEMS)
    index, size = build_index(docs.limit(0))
    assert search(index, size, items).count() == 0
    index, size = build_index(docs)
    assert search(index, size, items.limit(0)).count() == 0
    assert search(index, size, items).count() == 1
