"""Independent DuckDB statements of the results: one shared head, then one file per result."""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def statements() -> dict[str, str]:
    """The full statement of every result, by name."""
    head = (FOLDER / "shared" / "survey.sql").read_text()
    return {p.stem: head + p.read_text() for p in sorted(FOLDER.glob("*.sql"))}
