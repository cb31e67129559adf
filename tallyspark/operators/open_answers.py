"""Free-text answers: words that mark a wave, and sorting answers into reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import by_shuffle, materialize
from tallyspark.spec import DEFAULT, Questionnaire


def distinct_words(text: Column | str) -> Column:
    """The different words of a text: runs of letters in lower case, with ß as ss."""
    found = F.regexp_extract_all(text, F.lit(r"(\p{L}+)"))
    return F.array_distinct(F.transform(found, lambda w: F.replace(F.lower(w), F.lit("ß"), F.lit("ss"))))


def keywords(clean: DataFrame, text_column: str, top: int = 20) -> DataFrame:
    """The words of each wave that its answers have more often than those of other waves.

    A word is a run of letters, in lower case, and counts once per answer.  Words are
    ranked by the log-likelihood ratio of their two frequencies.  Answers become
    counts per wave and word before anything is compared.
    """
    answers = clean.select("survey_code", distinct_words(text_column).alias("words")).where(F.size("words") > 0)
    sizes = answers.groupBy("survey_code").agg(F.count(F.lit(1)).alias("n1"))
    every = sizes.agg(F.sum("n1").alias("n"))
    counts = answers.select("survey_code", F.explode("words").alias("word")).groupBy("survey_code", "word").agg(
        F.count(F.lit(1)).alias("a")
    )
    together = counts.groupBy("word").agg(F.sum("a").alias("both"))
    rows = counts.join(together, "word").join(sizes.join(every), "survey_code")
    a, b = F.col("a").cast("double"), (F.col("both") - F.col("a")).cast("double")
    n, n1 = F.col("n").cast("double"), F.col("n1").cast("double")
    e1, e2 = n1 * (a + b) / n, (n - n1) * (a + b) / n
    score = 2.0 * (a * F.log(a / e1) + F.when(b > 0, b * F.log(F.try_divide(b, e2))).otherwise(0.0))
    marked = rows.where((n == n1) | (a * (n - n1) > b * n1))
    order = Window.partitionBy("survey_code").orderBy(F.desc("score"), "word")
    scored = marked.select(
        "survey_code", "word", F.col("a").cast("long").alias("answers"), b.cast("long").alias("elsewhere"), score.alias("score")
    )
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


#: Log-likelihood ratio that chance exceeds once in a thousand words.
CLEAR = 10.83
#: Weight of a word that stands in a reason's own label.
LABEL_WEIGHT = 3.0


def reason_words(words: DataFrame, reasons: DataFrame, items: Sequence[str], answers: int) -> DataFrame:
    """(word, reason, weight): words that speak for a listed reason.

    These are words of the reason's label, and words that people who ticked the reason
    write clearly more often than others.  The weight is the logarithm of how much more
    often.  `words` has a row per answer and word with the answer's ticks.
    """
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("all"), *(F.count_if(F.col(c)).alias(c) for c in items))
    sizes = words.dropDuplicates(["export_file", "row_no"]).agg(*(F.count_if(F.col(c)).alias(c) for c in items)).first()
    each = F.array(*(F.struct(F.lit(c).alias("reason"), F.col(c).cast("double").alias("a"), F.lit(float(sizes[c])).alias("ticked")) for c in items))
    long = per_word.select("word", F.col("all").cast("double").alias("all"), F.inline(each))
    a, both, ticked, n = F.col("a"), F.col("all"), F.col("ticked"), float(answers)
    b, e1, e2 = both - a, both * ticked / n, both * (n - ticked) / n
    ratio = 2.0 * (F.when(a > 0, a * F.log(F.try_divide(a, e1))).otherwise(0.0) + F.when(b > 0, b * F.log(F.try_divide(b, e2))).otherwise(0.0))
    weight = F.log(F.try_divide((a + 0.5) * (n - ticked + 1), (b + 0.5) * (ticked + 1)))
    learned = long.where((a > e1) & (ratio >= CLEAR)).select("word", "reason", weight.alias("weight"))
    named = reasons.select(F.explode("words").alias("word"), "reason")
    # A word that several labels share tells none of them apart; short ones are articles and the like.
    own = named.where(F.length("word") > 3).groupBy("word").agg(F.min("reason").alias("reason"), F.count(F.lit(1)).alias("k")).where("k = 1")
    labels = own.select("word", "reason", F.lit(LABEL_WEIGHT).alias("weight"))
    return learned.unionByName(labels).groupBy("word", "reason").agg(F.max("weight").alias("weight"))


def code_answers(
    clean: DataFrame, text_column: str, reasons: DataFrame, items: Sequence[str], common: float = 0.05, support: int = 3, spec: Questionnaire = DEFAULT
) -> DataFrame:
    """Sort every open answer into a listed reason, or a new one.

    `reasons` has reason (its column), name and label; `items` are the columns that can be
    chosen.  An answer gets the reason that its words speak for most (`kind` is listed).  What
    is left is grouped by theme: the word that most of the left answers share, among words that at
    least `support` of them and at most the share `common` of all answers have, the longest of
    equally frequent ones; this word names the new reason.  Answers without such a word are single ones, and those without
    any letter unclear; both have no reason.  `word` shows what decided most.  Blank answers have no row.
    """
    key = ["export_file", "row_no"]
    ticks = [F.coalesce(F.col(c) == spec.tick_code, F.lit(False)).alias(c) for c in items]
    written = clean.where(F.col(text_column).rlike(r"\S"))
    answers = materialize(written.select(*key, "survey_code", distinct_words(text_column).alias("found"), *ticks))
    words = answers.select(*key, *items, F.explode("found").alias("word"))
    total = answers.where(F.size("found") > 0).count()
    listed = reasons.where(F.col("reason").isin(*items))
    speaking = materialize(reason_words(words, listed.select("reason", distinct_words("label").alias("words")), items, total))
    scored = words.select(*key, "word").join(by_shuffle(speaking), "word").groupBy(*key, "reason").agg(
        F.sum("weight").alias("score"), F.max(F.struct("weight", "word")).alias("top")
    )
    best = scored.groupBy(*key).agg(F.max(F.struct("score", "reason", F.col("top.word").alias("word"))).alias("best"))
    coded = materialize(best.select(*key, "best.*"))
    left = words.select(*key, "word").join(by_shuffle(coded.select(*key)), key, "left_anti")
    spread = words.groupBy("word").agg(F.count(F.lit(1)).alias("all")).where((F.col("all") <= common * total) & (F.length("word") > 3))
    themes = left.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= support).join(by_shuffle(spread), "word")
    themed = materialize(left.join(by_shuffle(themes.select("word", "n")), "word"))

    def leading(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(*key).agg(F.max(F.struct("n", F.length("word"), "word")).alias("theme"))

    # Only themes that lead in enough answers stay; the other answers choose again among these.
    kept = leading(themed).groupBy(F.col("theme.word").alias("word")).count().where(F.col("count") >= support)
    new = leading(themed.join(by_shuffle(kept.select("word")), "word"))
    name = F.coalesce("name", "theme.word")
    kind = F.when(F.col("reason").isNotNull(), "listed").when(F.col("theme").isNotNull(), "new").when(F.size("found") > 0, "single").otherwise("unclear")
    return (
        answers.select(*key, "survey_code", "found")
        .join(by_shuffle(coded), key, "left")
        .join(by_shuffle(new), key, "left")
        .join(F.broadcast(listed.select("reason", "name")), "reason", "left")
        .select(*key, "survey_code", kind.alias("kind"), F.col("reason").alias("item"), name.alias("reason"), F.coalesce("word", "theme.word").alias("word"), "score")
    )
