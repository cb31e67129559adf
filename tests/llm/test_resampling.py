"""Scores and ranks of resampling, and the radix sort under it, equal plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tallyspark.llm import radix
from tallyspark.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank int, score string"


def _features(text: str | None, longest: int) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def _expected(docs: list[tuple], target: list[tuple], longest: int) -> list[tuple]:
    found = {doc_id: _features(text, longest) for doc_id, text, *_ in docs}
    s = Counter(b for _, buckets in found.values() for b in buckets)
    t = Counter(b for _, text, *_ in target for b in _features(text, longest)[1])
    rows, order = {}, []
    for doc_id, (n_words, buckets) in found.items():
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in buckets
        )
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [doc_id, len(buckets), weight, score, None]
        if n_words >= 20:
            order.append((-score, doc_id))
    for k, (_, doc_id) in enumerate(sorted(order)[: len(order) * 10 // 100]):
        rows[doc_id][4] = k + 1
    return sorted(map(tuple, rows.values()))


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_scoring_each_document(spark, longest):
    draw = random.Random(7)
    vocabulary = [f"w{k}" for k in range(300)] + ["Ärger", "ä", "X-ray", "NUL\0l"]
    texts = [None, "", "...", "sun " * 20_000, *(" ".join(draw.choices(vocabulary, k=draw.choice([5, 20, 200]))) for _ in range(200))]
    docs = [(draw.randrange(-(2**62), 2**62) if k % 2 else k, text, 1, "a") for k, text in enumerate(texts)]
    target = [(1, " ".join(vocabulary[:40] * 3), 1, "a"), (2, None, 1, "a")]
    got = resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(target, SCHEMA), longest=longest)
    assert got.columns == ["id", "n_features", "weight", "score", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == _expected(docs, target, longest)


def test_no_documents_no_target_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "sun " * 30, 1, "a")] * 20, SCHEMA)
    assert resample(docs.limit(0), docs).count() == 0
    got = [r["rank"] for r in resample(docs, docs.limit(0)).collect()]
    assert sorted(got, key=str) == [1, 2, *[None] * 18]


def test_radix_sort_ranks_in_order_of_all_keys(spark, monkeypatch):
    monkeypatch.setattr(radix, "BLOCK", 4)  # blocks of 16 rows
    draw = random.Random(9)
    rows = [(draw.choice([0, 0, 0, -5, 2**40, -(2**63), 2**63 - 1]), draw.choice([None, k, -k]), k) for k in range(400)]
    df = spark.createDataFrame(rows, "a long, b long, digit_ int").repartition(6)
    got = sorted(radix.ranked(df, ["a", "b"]).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 401))
    in_order = [(r["a"], -(2**63) if r["b"] is None else r["b"]) for r in got]
    assert in_order == sorted(in_order)
    assert sorted(r["digit_"] for r in got) == list(range(400))
