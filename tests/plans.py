"""Checks on the physical plan of an analysis.

An analysis must not evaluate Python (no UDF, no pandas function) and must
not run a window over answer rows: every window has to sit on an aggregate,
so it sees count tables, not respondents.
"""

from __future__ import annotations

PYTHON_NODES = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "MapInPandas",
    "MapInArrow",
    "FlatMapGroupsInPandas",
    "FlatMapCoGroupsInPandas",
    "AggregateInPandas",
    "WindowInPandas",
    "PythonMapInArrow",
)
AGGREGATES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate")
ROW_SOURCES = ("export_rows",)


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _nodes(node):
    yield node
    for child in _children(node):
        yield from _nodes(child)


def _reads_rows_without_aggregate(node) -> bool:
    name = node.nodeName()
    if any(a in name for a in AGGREGATES):
        return False
    if "Scan" in name and any(s in node.toString() for s in ROW_SOURCES):
        return True
    return any(_reads_rows_without_aggregate(c) for c in _children(node))


def plan_problems(df) -> list[str]:
    plan = df._jdf.queryExecution().sparkPlan()
    problems = []
    for node in _nodes(plan):
        name = node.nodeName()
        if any(p in name for p in PYTHON_NODES):
            problems.append(f"Python evaluation: {name}")
        if name == "Window" and any(_reads_rows_without_aggregate(c) for c in _children(node)):
            problems.append("window over answer rows")
    return problems
