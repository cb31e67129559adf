"""Ready-to-run corpus jobs: each takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    benchmark_overlap,
    fingerprint,
    frequent_lines,
    language,
    language_model,
    main_text,
    near_duplicates,
    personal_data,
    ranked_search,
    repeated_spans,
    resampling,
    source_mix,
    toxicity,
)
from tallyspark.llm.tables import fold, read


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half passes takes of each document, sources weighing 5, 2, 1.

    Within a source, long documents are taken more often than short ones.
    """
    mixed = source_mix.mix(read(spark, folder, "documents"), document_weight=source_mix.length_weight(F.col("text")))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    model = language.fit(docs.where(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", language.languages(F.col("text"), model, docs).alias("found"))
    return found.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.col("found.shares").alias("lang_shares"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten words in a row of a test item."""
    docs = read(spark, folder, "documents")
    rows = benchmark_overlap.with_overlap(docs, read(spark, folder, "benchmark"), into="found")
    return rows.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document and its number of links."""
    found = near_duplicates.classes(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stood elsewhere before."""
    docs = repeated_spans.remove_repeats(read(spark, folder, "documents"))
    return docs.select("doc_id", "text", "removed_chars")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document; counts and checksum cover the patterns' finds."""
    docs = read(spark, folder, "documents")
    rows = docs.select("doc_id", personal_data.spans(F.col("text"), docs).alias("found"))

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["base"])
    return rows.withColumn("base", base).select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(fold("doc_id", 5) != 0))
    rows = docs.select("doc_id", toxicity.score(F.col("text"), model, docs).alias("found"))
    return rows.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.worst",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited text, whose last half is the next document's start."""
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = fingerprint.band(docs)
    marked = fingerprint.add_fingerprint(docs, "text", lexicon, "fingerprint")
    paired = fingerprint.with_next(marked, "doc_id", ["text", "fingerprint"])
    size, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - half), F.substr(F.col("next.text"), F.lit(1), half))
    rows = paired.select(
        "doc_id", size.cast("long").alias("n_chars"), "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"), edited.alias("edited")
    )
    rows = fingerprint.add_fingerprint(rows, "edited", lexicon, "edited_fingerprint")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprint.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprint.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 chance of every document under a model learned from six sevenths of them."""
    rows = language_model.corpus_scores(read(spark, folder, "documents"), learn=fold("doc_id", 7) != 2)
    return rows.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract(read(spark, folder, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def without_frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least ten documents share."""
    docs = frequent_lines.drop_frequent_lines(read(spark, folder, "documents"))
    return docs.select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "text"
    )


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each test item."""
    index, size = ranked_search.build_index(read(spark, folder, "documents"))
    return ranked_search.search(index, size, read(spark, folder, "benchmark"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the test items."""
    drawn = resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
