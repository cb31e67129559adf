"""The mix reaches its targets, repeats itself and takes no document too often."""

from __future__ import annotations

from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from tallyspark.llm.source_mix import expand, length_weight, mix

SCHEMA = "doc_id long, text string, source string, mix string, plan_ int"


def _targets(sizes: dict, weights: dict, total: float) -> dict:
    """By raising sources to their caps one round after the other."""
    full: dict = {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in full}
        rest = total - sum(full.values())
        level = {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        over = {s: 2.0 * sizes[s] for s in open_ if level[s] > 2 * sizes[s]}
        if not over:
            return full | level
        full |= over


def test_words_of_each_source_come_near_the_target(spark):
    # Made-up texts of 0 to 60 words in four sources of different size, one of them null.
    rows = [(k, " ".join(["word"] * (k * 7 % 61)), ("a", "b", "b", "c", None, "c", "c")[k % 7], "x", 1) for k in range(3000)]
    rows += [(5000, None, "a", "x", 1), (5001, "", None, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix(docs)
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r["mix"]["size"] == len((r["text"] or "").split())
        assert r["mix"]["taken"] == r["mix"]["size"] * r["mix"]["copies"] <= 2 * r["mix"]["size"]
        sizes[r["source"]] += r["mix"]["size"]
        taken[r["source"]] += r["mix"]["taken"]
        target[r["source"]] = r["mix"]["target"]
    expected = _targets(sizes, {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0}, 1.5 * sum(sizes.values()))
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    again = {r["doc_id"]: r["mix"]["copies"] for r in mix(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["mix"]["copies"] for r in got}
    repeated = expand(mix(docs, into="new"), "new")
    assert repeated.columns == docs.columns
    assert repeated.count() == sum(again.values())


def test_copies_are_in_proportion_to_document_weights(spark):
    # Made-up texts of 5 to 5000 letters; those ten times as long weigh one more.
    rows = [(k, " ".join(["word"] * 10 ** (k % 4)) + " x" * (k % 3), "ab"[k % 5 == 0], "x", 1) for k in range(4000)]
    got = mix(spark.createDataFrame(rows, SCHEMA), document_weight=length_weight(F.col("text"))).collect()
    for source in "ab":
        own = [r for r in got if r["source"] == source]
        target = own[0]["mix"]["target"]
        assert abs(sum(r["mix"]["taken"] for r in own) - target) <= 1002
        words, copies = defaultdict(int), defaultdict(list)
        for r in own:
            digits = len(str(len(r["text"])))
            words[digits] += r["mix"]["size"]
            copies[digits].append(r["mix"]["copies"])
        # The level at which copies of weight times level, at most 2, make up the target; by halving.
        low, high = 0.0, 2.0
        for _ in range(60):
            level = (low + high) / 2
            low, high = (level, high) if sum(n * min(2, d * level) for d, n in words.items()) < target else (low, level)
        for digits, taken in copies.items():
            assert sum(taken) / len(taken) == pytest.approx(min(2, digits * level), abs=0.12)


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0
