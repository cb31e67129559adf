"""Hits of test items equal those of comparing every window with every place."""

from __future__ import annotations

import random
import re

from tallyspark.llm.benchmark_overlap import drop_contaminated, with_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id string, text string, n_hit int"
DOCS = "doc_id long, text string, found string"


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(lower)


def _expected(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words, hit, found = _words(text), set(), set()
    for item_id, item, _ in items:
        parts = _words(item)
        for k in range(max(1, len(parts) - 9) if parts else 0):
            part = parts[k : k + 10]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found - {None})


def test_hits_equal_every_window(spark):
    draw = random.Random(1)
    made = [draw.choice(["Sun", "moon", "é-toile", "4x", "Ärger", "rain", "fog"]) for _ in range(4000)]
    items = [(f"i{k}", ", ".join(made[k * 30 : k * 30 + 4 + 3 * k]), 1) for k in range(8)]
    items += [("i0", "sun", 1), ("none", None, 1), ("blank", " .!", 1), (None, "fog fog fog", 1), ("i3", items[3][1], 1)]
    texts = [None, "", "...", "MOON!", *(" ".join(made[k : k + 60]) for k in range(0, 3000, 45))]
    docs = spark.createDataFrame([(k, t, "a") for k, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(items, ITEMS)
    rows = with_overlap(docs, bench, into="o").collect()
    for r in rows:
        assert (r["o"]["n_words"], r["o"]["n_hit"], r["o"]["items"]) == _expected(r["text"], items)
        marked = " ".join(r["text"][s["start"] : s["end"]] for s in r["o"]["spans"] or [])
        assert len(_words(marked)) == r["o"]["n_hit"]
    clean = drop_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {r["doc_id"] for r in rows if not r["o"]["n_hit"]}


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "sun and moon", "a")], DOCS)
    assert drop_contaminated(docs, spark.createDataFrame([], ITEMS)).count() == 1
    assert drop_contaminated(docs.limit(0), spark.createDataFrame([("a", "sun", 1)], ITEMS)).count() == 0


def test_several_automata_find_what_one_finds(spark):
    draw = random.Random(5)
    made = [draw.choice(["Sun", "moon", "é-toile", "4x", "Ärger", "rain"]) for _ in range(900)]
    # Items that overlap each other by half, so that hits of different automata meet in the texts.
    items = [(f"i{k}", " ".join(made[k * 10 : k * 10 + 20]), 1) for k in range(40)] + [(None, "moon rain", 1), ("i3", None, 1)]
    texts = [None, "", "fog", *(", ".join(made[k : k + 50]) for k in range(0, 850, 35))]
    docs = spark.createDataFrame([(k, t, "a") for k, t in enumerate(texts)] + [(4, texts[4], "a")], DOCS)
    bench = spark.createDataFrame(items, ITEMS)
    one = with_overlap(docs, bench).orderBy("doc_id").collect()
    size = sum(len((i[1] or "").encode()) for i in items)
    assert with_overlap(docs, bench, max_mb=size / 2.5e6).orderBy("doc_id").collect() == one
    assert max(len(r["overlap"]["items"]) for r in one) > 3
