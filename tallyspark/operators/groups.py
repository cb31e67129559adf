"""Which groups of users stand out, and which sets of features reach most users.

Users are counted by their pattern of the few answers that matter, and all combinations
are formed from the patterns.  Their number depends on the questionnaire, not on
how many people answered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import materialize
from tallyspark.sources.exports import users
from tallyspark.spec import DEFAULT, Questionnaire


def standout_groups(
    clean: DataFrame,
    outcome: str,
    traits: Mapping[str, Sequence[int]],
    most: int = 20,
    spec: Questionnaire = DEFAULT,
) -> DataFrame:
    """User groups, described by up to three traits, that are dissatisfied more often than the rest.

    ``traits`` names the values that describe a user, by column.  An ``outcome`` from 1 to 5 is
    known, and 4 or 5 dissatisfied.  Groups of under 1 % or of all users are ignored.  A group must
    score higher than any group that some of its traits describe, so each trait adds something.
    """
    known = users(clean, spec).where(F.col(outcome).between(1, 5))
    described = [
        F.when(F.col(c).isin(list(values)), F.concat(F.lit(f"{c}="), F.col(c).cast("int").cast("string"))).alias(c)
        for c, values in sorted(traits.items())
    ]
    columns = sorted(traits)
    patterns = known.select(*described, (F.col(outcome) >= 4).alias("bad")).groupBy(*columns).agg(
        F.count("*").alias("n"), F.count_if("bad").alias("bad")
    )

    def joined(parts: Sequence[str]) -> F.Column:
        # Null where a user lacks one of the traits.
        return F.concat(*[part for c in parts for part in (F.lit(", "), F.col(c))][1:])

    patterns = materialize(patterns)
    every = [joined(parts) for size in (1, 2, 3) for parts in combinations(columns, size)]
    sums = patterns.select("n", "bad", F.explode(F.array(*every)).alias("traits")).where("traits IS NOT NULL")
    groups = sums.groupBy("traits").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = patterns.agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    within = groups.join(F.broadcast(total), (F.col("n") * 100 >= F.col("all_n")) & (F.col("n") < F.col("all_n")))
    n, rest = F.col("n"), F.col("all_n") - F.col("n")
    p, q, r = F.col("bad") / n, (F.col("all_bad") - F.col("bad")) / rest, F.col("all_bad") / F.col("all_n")
    spread = F.sqrt(r * (1 - r) * (1 / n + 1 / rest))
    scored = materialize(within.select("traits", "n", (100 * p).alias("pct"), (100 * q).alias("rest_pct"), F.try_divide(p - q, spread).alias("score")))
    part = [F.get(F.split("traits", ", "), k) for k in range(3)]
    fewer = F.array(*part, *(F.concat(a, F.lit(", "), b) for a, b in combinations(part, 2)))
    broader = scored.select("traits", "score", F.explode(fewer).alias("fewer")).where("fewer <> traits")
    beaten = broader.join(scored.select(F.col("traits").alias("fewer"), F.col("score").alias("other")), "fewer").where("other >= score")
    best = scored.where("score > 0").join(beaten.select("traits").distinct(), "traits", "left_anti")
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "traits")).cast("int")  # at most a few thousand groups
    return best.withColumn("rank", rank).where(F.col("rank") <= most).select("traits", "n", "pct", "rest_pct", "score", "rank")


def feature_reach(clean: DataFrame, items: Sequence[str], display: DataFrame, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Per wave and number of items: the set of ticked items that reaches the most users.

    A set is a number whose bits name its items, like the pattern of a user's ticks.
    """
    items = sorted(items)
    tick = [F.coalesce(F.col(c) == spec.tick_code, F.lit(False)).cast("int") * 2**k for k, c in enumerate(items)]
    ticked = users(clean, spec).select("survey_code", sum(tick, F.lit(0)).alias("ticks"))
    patterns = ticked.groupBy("survey_code", "ticks").agg(F.count("*").alias("n"))
    sets = patterns.withColumn("chosen", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(items) - 1))))
    hit = F.when(F.col("ticks").bitwiseAND(F.col("chosen")) != 0, F.col("n"))
    reached = sets.groupBy("survey_code", "chosen").agg(F.coalesce(F.sum(hit), F.lit(0)).alias("reached"), F.sum("n").alias("base"))
    names = F.array_compact(F.array(*(F.when(F.col("chosen").bitwiseAND(F.lit(2**k)) != 0, F.lit(c)) for k, c in enumerate(items))))
    named = reached.select("*", F.bit_count("chosen").cast("int").alias("size"), names.alias("names"), F.array_join(names, ", ").alias("items"))
    first = F.row_number().over(Window.partitionBy("survey_code", "size").orderBy(F.desc("reached"), "items"))
    best = named.withColumn("first", first).where("first = 1")
    label = display.where(F.col("var_name").isin(items)).agg(F.map_from_entries(F.collect_list(F.struct("var_name", "display"))).alias("labels"))
    features = F.array_join(F.transform("names", lambda name: F.element_at("labels", name)), "; ")
    return best.join(F.broadcast(label), F.lit(True)).select(
        "survey_code", "size", "items", features.alias("features"), "reached", "base", (F.col("reached") / F.col("base") * 100).alias("pct")
    )
