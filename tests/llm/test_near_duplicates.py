"""Near-duplicate classes and links equal those of comparing every pair."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tallyspark.llm.components import components
from tallyspark.llm.near_duplicates import choose_bands, classes, keep_one

SCHEMA = "doc_id long, text string, id string, node string, kept_ string"


def _texts() -> list[str | None]:
    """Made-up texts: copies with more and more changed words, exact copies and odd ones."""
    draw = random.Random(4)
    texts: list[str | None] = [None, None, "", " \n", "one", "One", "two words", "x " * 500]
    for _ in range(6):
        words = [f"w{draw.randrange(5000)}" for _ in range(120)]
        texts += [" ".join(words)] * 2
        for _ in range(5):
            words[draw.randrange(120)] = f"new{draw.randrange(5000)}"
            texts.append(" ".join(words))
    return texts


def _grams(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _expected(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    grams, links, root = [_grams(t) for t in texts], [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            links[a] += 1
            links[b] += 1
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    return {k: (root[k], links[k]) for k in range(len(texts))}


def test_classes_equal_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "a", "b", "c") for k, t in enumerate(texts)], SCHEMA)
    got = {r["id"]: (r["class_id"], r["n_links"]) for r in classes(docs).collect()}
    expected = _expected(texts)
    assert got == expected
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    no_words = {0, 1, 2, 3}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for c, _ in expected.values()} | no_words)


def test_empty_table_and_repeated_rows(spark):
    assert keep_one(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (1, "the same row lands here more than once", None, None, None)
    assert keep_one(spark.createDataFrame([row] * 3, SCHEMA)).count() == 1


@pytest.mark.parametrize("similarity,recall", [(0.8, 0.995), (0.5, 0.9), (1.0, 0.99)])
def test_bands_reach_the_recall(similarity, recall):
    bands, rows = choose_bands(similarity, recall)
    assert 1 - (1 - similarity**rows) ** bands >= recall
    assert bands * rows <= 200


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["root"] for r in components(edges).collect()}
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100}
