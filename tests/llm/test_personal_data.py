"""Personal data in texts.  All addresses and numbers here are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import queries
from tallyspark.llm.personal_data import KINDS, find, made_up_examples, mask, pattern_spans, spans, train, valid
from tallyspark.llm.tagger import Tagger

SCHEMA = "doc_id long, text string, found string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger() -> Tagger:
    return train(made_up_examples(600), epochs=3)


def test_patterns_equal_plain_matching():
    draw = random.Random(8)
    parts = ["@", ".", "a", "b-", "+", "1", "4111111111111111", "255", "300", "7.7.7", " ", "(", ")", "\n", "é", "+1 555 010 9999", "%"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        found = [(k, *m.span()) for k in KINDS for m in re.finditer(PLAIN[k], text) if valid(k, m.group())]
        assert pattern_spans(text) == sorted(found, key=lambda s: (s[1], KINDS.index(s[0]))), text


def test_gradient_equals_differences():
    draw = np.random.default_rng(1)
    small = Tagger(5, 3, hidden=3)
    small.w = {k: v.astype(np.float64) for k, v in small.w.items()}
    chars, gold = draw.integers(0, 5, (6, 4)), draw.integers(0, 3, (6, 4))

    def loss() -> float:
        emit, _ = small.scores(chars)
        paths = emit[0]
        for now in emit[1:]:
            paths = np.log(np.exp(paths[:, :, None] + small.w["step"]).sum(axis=1)) + now
        own = np.take_along_axis(emit, gold[:, :, None], 2).sum(axis=(0, 2)) + small.w["step"][gold[:-1], gold[1:]].sum(axis=0)
        return float((np.log(np.exp(paths).sum(axis=1)) - own).mean())

    for name, slope in small.gradient(chars, gold).items():
        at = np.unravel_index(int(np.abs(slope).argmax()), slope.shape)
        kept = small.w[name][at]
        sides = []
        for step in (1e-4, -1e-4):
            small.w[name][at] = kept + step
            sides.append(loss())
        small.w[name][at] = kept
        assert slope[at] == pytest.approx((sides[0] - sides[1]) / 2e-4, rel=0.02, abs=1e-4), name


def test_spans_and_masks(spark, tagger):
    long = "word " * 30_000 + "mail jo.ex@mail.example.org now"
    texts = [None, "", "nothing here", "Call +1 555 010 9999 or 10.0.0.7.", "4111 1111 1111 1111", long]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)
    rows = docs.orderBy("doc_id").select("text", spans(F.col("text"), docs, tagger).alias("s")).collect()
    for r in rows:
        base = [(s["kind"], s["start"], s["end"]) for s in r["s"] if s["base"]]
        assert base == pattern_spans(r["text"] or "")
    masked = mask(docs, tagger=tagger)
    assert masked.columns == docs.columns
    got = [r["text"] for r in masked.orderBy("doc_id").collect()]
    assert got[:3] == texts[:3]
    assert got[3:5] == ["Call <phone> or <ip>.", "<card>"]
    assert got[5] == long.replace("jo.ex@mail.example.org", "<email>")
    assert mask(docs.limit(0), tagger=tagger).count() == 0


def test_job_counts_each_kind(spark, tmp_path):
    # Addresses and numbers are made up for the test.
    texts = [(1, "a@b.example, c@d.example and 10.0.0.1"), (2, None), (3, "+49 170 1234567")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [(2, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 1)]
    assert rows[0]["spans"] == "email:0:11,email:13:24,ip:29:37" and rows[1]["spans"] == ""


def test_tagger_adds_what_patterns_miss():
    """Learned on some made-up texts, tried on others: values that touch no pattern's match."""
    learned = train(made_up_examples())
    held_out = made_up_examples(500, seed=99)
    right = wrong = missed = 0
    for (_, gold), found in zip(held_out, find([t for t, _ in held_out], learned), strict=True):
        base = [s for s in found if s[3]]
        added = {s[:3] for s in found if not s[3]}
        open_ = {s for s in gold if s[2] <= 96 and all(s[2] <= b[1] or s[1] >= b[2] for b in base)}
        right, wrong, missed = right + len(added & open_), wrong + len(added - set(gold)), missed + len(open_ - added)
    assert right > 200 and wrong <= 0.03 * right and missed <= 0.15 * (right + missed)
    text = "cards 4111111111111111 4111111111111111 and (555) 010-9999 too"
    assert [(k, text[a:b]) for k, a, b, _ in find([text], learned)[0]] == [
        ("card", "4111111111111111"), ("card", "4111111111111111"), ("phone", "(555) 010-9999")
    ]
    plain = ["On 2024-01-02 12:00 version 1.2.3 sold 12,500 units (35) for 1200 or 1500", "ISBN 3-16-148410-0", "DE89 3704 0044 0532 0130 00"]
    assert find(plain, learned) == [[], [], []]
