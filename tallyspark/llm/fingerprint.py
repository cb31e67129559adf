"""I-Match fingerprints: hashes of a document's telling terms.

Terms are kept if the share of documents that have them lies in a band: neither rare,
which any edit would change, nor so frequent that all documents share them.  The sorted
distinct terms of a document are hashed once per lexicon; the lexicons are random parts
of the band (Kolcz et al. 2004), so that an edit changes only some of the hashes.

A band has at most (mean terms per document) / (least share) terms, however many
documents there are; so it is small enough to be part of the query plan.

Words are separated by white space; case does not count.  Null counts as an empty text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import free_name

LEXICONS = 64
NONE = "----"  # stands for a lexicon of which the document has no term


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value worked out once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def terms(text: Column) -> Column:
    """Sorted hashes of the distinct words of a text."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"))
    return F.array_sort(F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w)))


def band(docs: DataFrame, text_column: str = "text", least: float = 0.005, most: float = 0.3) -> list[int]:
    """Hashes of the terms that at least and at most these shares of the documents have."""
    total = docs.count()
    each = docs.select(F.explode(terms(F.col(text_column))).alias("term")).groupBy("term").count()
    return sorted(r["term"] for r in each.where(F.col("count").between(least * total, most * total)).select("term").collect())


def add_fingerprint(docs: DataFrame, text_column: str, lexicon: list[int], into: str) -> DataFrame:
    """Add LEXICONS parts of four hex digits each, as one string.

    A term of the band belongs to the lexicon that its hash names.  If a document has no
    term of the band, all its terms are dealt to the lexicons instead, so that an edit
    changes only some parts then too.  Texts without terms share one fingerprint.  A
    column named `into` is replaced; all others stay.
    """
    every = free_name([*docs.columns, into], "terms")
    listed = ",".join(f"{term}L" for term in lexicon) or "NULL"  # as text, since one literal at a time is slow

    def hashed(values: Column) -> Column:
        return F.lower(F.lpad(F.hex(F.pmod(F.xxhash64(values), F.lit(65536))), 4, "0"))

    def part(known: Column, k: Column) -> Column:
        own = F.filter(known, lambda t: F.pmod(t, F.lit(LEXICONS)) == k)
        return _once(own, lambda o: F.when(F.size(o) > 0, hashed(o)).otherwise(F.lit(NONE)))

    def parts(known: Column) -> Column:
        each = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(LEXICONS - 1)), lambda k: part(known, k)), "")
        return F.when(F.size(known) > 0, each).otherwise(F.repeat(hashed(known), F.lit(LEXICONS)))

    def telling(known: Column) -> Column:
        return F.when(F.size(known) > 0, known).otherwise(F.col(every))

    return (
        docs.withColumn(every, terms(F.col(text_column)))
        .withColumn(into, _once(_once(F.expr(f"filter(`{every}`, t -> t IN ({listed}))"), telling), parts))
        .drop(every)
    )


def likeness(one: str, other: str) -> Column:
    """Share of equal parts among those that either of two fingerprint columns has."""

    def parts(name: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(LEXICONS - 1)), lambda k: F.substr(F.col(name), k * 4 + 1, F.lit(4)))

    both = F.arrays_zip(parts(one).alias("a"), parts(other).alias("b"))
    either = F.filter(both, lambda p: (p["a"] != NONE) | (p["b"] != NONE))

    def share(pairs: Column) -> Column:
        same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
        return F.when(F.size(pairs) > 0, same / F.size(pairs)).otherwise(F.lit(0.0))

    return _once(either, share)


def with_next(docs: DataFrame, id_column: str, columns: list[str], into: str = "next") -> DataFrame:
    """Add a struct with these columns of the next document by id; after the last comes the first.

    Documents are dealt into ranges of ids, as many as there are shuffle partitions.
    The first document of a range is copied to the range before, so that each range
    can be sorted alone.  Null ids come first; equal ids are ordered by a hash.  A column
    named `into` is replaced; all others stay.
    """
    at = free_name([*docs.columns, into], "at")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63) + 1))
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    keys = docs.select(key.alias("k"))
    cuts = keys.agg(F.percentile_approx("k", shares, 10_000)).first()[0]
    if cuts is None:
        return docs.withColumn(into, F.struct(*columns))
    # Percentiles are rounded for large ids; each range begins at the least id that is really there.
    beyond = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda b: b <= F.col("k")))
    bounds = sorted(r[0] for r in keys.groupBy(beyond).agg(F.min("k")).select(F.col("min(k)")).collect())
    starts = F.array(*map(F.lit, bounds))
    own = F.size(F.filter(starts, lambda b: b <= key)) - 1
    before = F.struct(F.pmod(own - 1, F.lit(len(bounds))).alias("range"), (key == bounds[0]).alias("wraps"), F.lit(True).alias("copy"))
    itself = F.struct(own.alias("range"), F.lit(False).alias("wraps"), F.lit(False).alias("copy"))
    spread = docs.withColumn(at, F.explode(F.when(F.array_contains(starts, key), F.array(itself, before)).otherwise(F.array(itself))))
    order = Window.partitionBy(f"{at}.range").orderBy(f"{at}.wraps", key, F.xxhash64(*columns), f"{at}.copy")
    return spread.withColumn(into, F.lead(F.struct(*columns)).over(order)).where(~F.col(f"{at}.copy")).drop(at)
