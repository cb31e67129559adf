"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = (
    "export_rows",
    "export_files",
    "survey_waves",
    "var_codebook",
    "value_codebook",
    "category_order",
    "label_aliases",
)


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (1, f"{v:.6e}") for v in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    import datetime as dt

    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            as_date = lambda v: v.date() if isinstance(v, dt.datetime) else v
            return as_date(a) == as_date(b)
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def diff(spark_df, oracle: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the oracle rows, as text."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    problems = []
    missing = [c for c in columns if c not in oracle.columns]
    if missing:
        return [f"oracle lacks columns {missing}"]
    a, b = rows_of(got, columns), rows_of(oracle, columns)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != oracle {len(b)}")
    for ra, rb in zip(a, b):
        if not all(close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra}\n oracle {rb}")
            if len(problems) >= limit:
                break
    return problems
