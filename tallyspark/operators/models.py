"""Models of attitudes: drivers of satisfaction, reliability of a scale, types of users.

Respondents are reduced to counts per combination of answers, or to sums, by
Spark; only such tables, whose size the questionnaire bounds, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize
from tallyspark.sources.exports import users
from tallyspark.spec import DEFAULT, Questionnaire


def logistic_fit(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Maximum-likelihood coefficients and standard errors for rows that occur n times.

    None if the likelihood has no single finite maximum: then a Newton step stays
    large until the information matrix is singular.
    """
    beta = np.zeros(x.shape[1])

    def likelihood(b: np.ndarray) -> float:
        return -float(n @ np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ b)))

    for _ in range(60):
        p = 1 / (1 + np.exp(-(x @ beta)))
        information = x.T @ (x * (n * p * (1 - p))[:, None])
        scale = np.sqrt(np.diag(information))
        if not (scale > 0).all() or np.linalg.cond(information / np.outer(scale, scale)) > 1e12:
            return None
        step = np.linalg.solve(information, x.T @ (n * (y - p)))
        if np.abs(step).max() < 1e-9:
            return beta, np.sqrt(np.diag(np.linalg.inv(information)))
        now = likelihood(beta)
        while likelihood(beta + step) < now - 1e-9 * abs(now):
            step /= 2
        beta = beta + step
    return None


def satisfaction_drivers(clean: DataFrame, items: Sequence[str], outcome: str, spec: Questionnaire = DEFAULT) -> DataFrame:
    """Logistic regression of a top-box answer on ticked items, over users with an answer."""
    ticks = [F.coalesce(F.col(c) == spec.tick_code, F.lit(False)).cast("int").alias(c) for c in items]
    good = F.col(outcome).isin(*spec.top_codes).cast("int").alias("good_")
    answered = users(clean, spec).where(F.col(outcome).isNotNull()).select(*ticks, good)
    cells = answered.groupBy(*items, "good_").agg(F.count(F.lit(1)).alias("n_")).toPandas().astype(float)
    n = cells["n_"].to_numpy()
    x = np.column_stack((np.ones(len(cells)), cells[list(items)].to_numpy()))
    found = logistic_fit(x, cells["good_"].to_numpy(), n) if len(cells) else None
    rows = []
    for k, term in enumerate(["intercept", *items]):
        estimate, error = (float(found[0][k]), float(found[1][k])) if found else (None, None)
        rows.append((term, int(n @ x[:, k]), estimate, error, float(np.exp(estimate)) if found else None))
    return clean.sparkSession.createDataFrame(rows, "term string, n long, estimate double, std_error double, odds_ratio double")


def scale_reliability(clean: DataFrame, items: Sequence[str], spec: Questionnaire = DEFAULT) -> DataFrame:
    """Cronbach's alpha per wave, alpha without each item, and item-rest correlation."""
    k = len(items)
    total = sum((F.col(c) for c in items[1:]), F.col(items[0]))
    complete = users(clean, spec).select("survey_code", *items).dropna().withColumn("total_", total)
    sums = complete.groupBy("survey_code").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.var_samp("total_").alias("total_var"),
        F.array(
            *(
                F.struct(
                    F.lit(c).alias("item"),
                    F.var_samp(c).alias("var"),
                    F.var_samp(F.col("total_") - F.col(c)).alias("rest_var"),
                    F.covar_samp(c, F.col("total_") - F.col(c)).alias("cov"),
                )
                for c in items
            )
        ).alias("items"),
    )
    own = F.aggregate("items", F.lit(0.0), lambda a, i: a + i["var"])
    rows = sums.withColumn("own_var", own).withColumn("i", F.explode("items"))

    def alpha(parts: int, own_var: F.Column, sum_var: F.Column) -> F.Column:
        return F.when(sum_var > 0, parts / (parts - 1) * (1.0 - own_var / sum_var))

    both = F.col("i.var") * F.col("i.rest_var")
    return rows.select(
        "survey_code",
        "i.item",
        "n",
        alpha(k, F.col("own_var"), F.col("total_var")).alias("alpha"),
        alpha(k - 1, F.col("own_var") - F.col("i.var"), F.col("i.rest_var")).alias("alpha_without"),
        F.when(both > 0, F.col("i.cov") / F.sqrt(both)).alias("item_rest"),
    )


def need_segments(
    clean: DataFrame, items: Sequence[str], groups: int = 4, starts: int = 6, spec: Questionnaire = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """(answers with their group, groups with size and centre) by k-means on the rating items.

    Distinct combinations of answers are clustered, weighted by how many users gave
    them; the best of several starts counts.  Groups are numbered by size.
    """
    rated = users(clean, spec).where(" AND ".join(f"`{c}` BETWEEN 1 AND 5" for c in items))
    vector = VectorAssembler(inputCols=list(items), outputCol="features_")
    patterns = materialize(rated.groupBy(*items).agg(F.count(F.lit(1)).cast("double").alias("n_")))
    schema = "group_no int, size long, centre array<double>"
    if patterns.isEmpty():
        empty = clean.sparkSession.createDataFrame([], schema)
        return rated.select("export_file", "row_no", "survey_code", F.lit(None).cast("int").alias("group_no")), empty
    points = vector.transform(patterns)
    kmeans = KMeans(k=groups, featuresCol="features_", predictionCol="group_", weightCol="n_", maxIter=100, tol=1e-5)
    fits = [kmeans.copy({kmeans.seed: seed}).fit(points) for seed in range(1, starts + 1)]
    model = min(fits, key=lambda m: m.summary.trainingCost)
    sizes = {r["group_"]: int(r["n"]) for r in model.transform(points).groupBy("group_").agg(F.sum("n_").alias("n")).collect()}
    order = sorted(sizes, key=lambda g: (-sizes[g], g))
    centres = model.clusterCenters()
    table = [(k + 1, sizes[g], [float(v) for v in centres[g]]) for k, g in enumerate(order)]
    number = F.array_position(F.array(*map(F.lit, order)), F.col("group_")).cast("int")
    found = model.transform(vector.transform(rated))
    return (
        found.select("export_file", "row_no", "survey_code", number.alias("group_no")),
        clean.sparkSession.createDataFrame(table, schema),
    )


def reuse_risk(
    clean: DataFrame, traits: Sequence[str], ratings: Sequence[str], outcome: str, folds: int = 5, spec: Questionnaire = DEFAULT
) -> DataFrame:
    """Chance of every user to turn away (outcome 4 or 5), learned from other users' outcomes.

    Users are dealt to folds; the risk of one fold comes from a logistic regression on all
    others, so nobody's own outcome counts.  It uses each trait's code and the mean of the
    valid ratings to one decimal.  Users are first counted per fold and combination of
    these, a table that the questionnaire bounds.  Without any known outcome the risk is 0.5.
    """
    codes = [F.when(F.col(c).isin(1, 2, 3, 4, 5), F.col(c)).otherwise(0).cast("int").alias(c) for c in traits]
    valid = F.filter(F.array(*ratings), lambda v: v.between(1, 5))
    mean = F.round(F.try_divide(F.aggregate(valid, F.lit(0.0), lambda a, v: a + v), F.size(valid)), 1)
    fold = F.pmod(F.xxhash64("export_file", "row_no"), F.lit(folds)).cast("int")
    cell = ["fold", *traits, "rating"]
    known = F.col(outcome).between(1, 5)
    each = users(clean, spec).select(
        "export_file", "row_no", "survey_code", fold.alias("fold"), *codes, F.coalesce(mean, F.lit(0.0)).alias("rating"),
        F.when(known, (F.col(outcome) >= 4).cast("double")).alias("away"),
    )
    # One column per code but the first, one for the rating and one for its absence.
    shown = {f"{c}_{k}": (F.col(c) == k).cast("double") for c in traits for k in range(1, 6)} | {"unrated": (F.col("rating") == 0).cast("double")}
    counts = each.groupBy(*cell, "away").agg(F.count(F.lit(1)).cast("double").alias("n")).withColumns(shown)
    vector = VectorAssembler(inputCols=[*shown, "rating"], outputCol="features")
    points = materialize(vector.transform(counts.coalesce(1)).select(*cell, "away", "n", "features"))
    learned = points.where("away IS NOT NULL")
    cells = points.select(*cell, "features").dropDuplicates(cell)
    model = LogisticRegression(labelCol="away", weightCol="n", regParam=1e-3, maxIter=100)
    risks = None
    for k in range(folds):
        others, own = learned.where(F.col("fold") != k), cells.where(F.col("fold") == k)
        if others.isEmpty():
            found = own.select(*cell, F.lit(0.5).alias("risk"))
        else:
            found = model.fit(others).transform(own).select(*cell, vector_to_array("probability")[1].alias("risk"))
        risks = found if risks is None else risks.unionByName(found)
    return each.join(F.broadcast(materialize(risks)), cell).select("export_file", "row_no", "survey_code", "risk")
