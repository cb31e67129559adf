"""Components equal those found by joining sets one edge after the other."""

from __future__ import annotations

import random

from tallyspark.llm.components import components


def _expected(edges: list[tuple[int, int]]) -> dict[int, int]:
    root: dict[int, int] = {}
    for a, b in edges:
        if a != b:
            one, other = root.setdefault(a, a), root.setdefault(b, b)
            root = {k: min(one, other) if r in (one, other) else r for k, r in root.items()}
    return root


def test_components(spark):
    draw = random.Random(3)
    hub = [(5000, k) for k in range(4000, 4400)]  # far more edges than any other node
    chain = [(k, k + 1) for k in range(6000, 6060)]
    edges = hub + chain + [(draw.randrange(900), draw.randrange(900)) for _ in range(500)] + [(7, 7), hub[0], (4000, 5000)]
    draw.shuffle(edges)
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["root"] for r in got} == _expected(edges)


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
