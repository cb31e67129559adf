"""Lines of many documents go, equal to counting the lines of every document."""

from __future__ import annotations

import random
import re
from collections import Counter

from tallyspark.llm.frequent_lines import drop_frequent_lines

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, lines_ string, gone_ int, new_ int, place int"


def _key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line).strip(BLANKS)


def _expected(texts: list[str | None], least: int, min_chars: int) -> list[tuple]:
    counts = Counter(key for text in texts for key in {_key(line) for line in (text or "").split("\n")})
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if counts[_key(line)] < least or len(_key(line)) < min_chars]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_equals_counting_every_line(spark):
    draw = random.Random(3)
    #   and É are neither stripped nor lower-cased.
    parts = ["Menu", " menu\t", " menu", "", "  ", "É", "é", "ab", "\x0cAB\r", "x" * 50_000, *(f"line {k}" for k in range(30))]
    texts = [None, "", "\n", "\n\n", *("\n".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(120))]
    texts.append("\n".join(f"line {k % 40}" for k in range(20_000)))
    docs = spark.createDataFrame([(k, t, "a", 1, 2, 3) for k, t in enumerate(texts)], SCHEMA)
    for least, min_chars in ((10, 1), (25, 2)):
        out = drop_frequent_lines(docs, min_documents=least, min_chars=min_chars)
        assert out.columns == [*docs.columns, "lines"]
        got = {r["doc_id"]: (r["text"], r["lines"]["n_lines"], r["lines"]["n_dropped"]) for r in out.collect()}
        assert [got[k] for k in range(len(texts))] == _expected(texts, least, min_chars)


def test_equal_rows_count_once_and_missing_ids_count(spark):
    # "again" stands in two documents, one of them landed five times; "here" in three without an id.
    rows = [(1, "again\na")] * 5 + [(2, "again\nb")] + [(None, f"here\n{k}") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(r["text"] for r in drop_frequent_lines(docs, min_documents=3).collect())
    assert got == sorted(["again\na"] * 5 + ["again\nb", "0", "1", "2"])


def test_empty_table(spark):
    assert drop_frequent_lines(spark.createDataFrame([], SCHEMA)).count() == 0
