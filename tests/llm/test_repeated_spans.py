"""Repeated passages go from every place but the first."""

from __future__ import annotations

from tallyspark.llm.repeated_spans import remove_repeats, sentences

# Made-up passage for the test.
PASSAGE = (
    "The old mill by the river has turned its wheel for three hundred years. "
    "Farmers still bring their grain there every autumn before the frost. "
    "Nobody remembers who laid the first stone of its walls. "
)
SCHEMA = "doc_id long, text string, run string, removed_chars_ string"


def test_only_the_first_place_keeps_a_passage(spark):
    texts = {
        3: f"Alpha opens this text. {PASSAGE}Alpha closes it.",
        5: f"Beta starts in another way! {PASSAGE}And beta ends.",
        7: PASSAGE + PASSAGE.upper(),
        8: None,
        9: "",
        10: "The old mill by the river has turned its wheel for three hundred years. Only one sentence repeats here.",
    }
    docs = spark.createDataFrame([(k, t, "a", "b") for k, t in texts.items()], SCHEMA)
    out = remove_repeats(docs)
    got = {r["doc_id"]: (r["text"], r["removed_chars"]) for r in out.collect()}
    assert out.columns == [*docs.columns, "removed_chars"]
    assert got == {
        3: (texts[3], 0),
        5: ("Beta starts in another way! And beta ends.", len(PASSAGE)),
        7: ("", 2 * len(PASSAGE)),
        8: (None, 0),
        9: ("", 0),
        10: (texts[10], 0),
    }


def test_short_sentences_at_either_end_of_a_passage_go(spark):
    # Made-up passage for the test.
    passage = f"So it was. {PASSAGE}Nobody ever asked. "
    docs = spark.createDataFrame([(k, f"Text {k} opens here. {passage}Text {k} closes.", "a", "b") for k in range(3)], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in remove_repeats(docs).collect()}
    assert got == {0: f"Text 0 opens here. {passage}Text 0 closes.", 1: "Text 1 opens here. Text 1 closes.", 2: "Text 2 opens here. Text 2 closes."}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sentences_cover_the_text():
    for text in (PASSAGE, "word " * 400, "no end", "\n\n a. b?! c\n", " ".join(f"w{k}" for k in range(900))):
        found = list(sentences(text))
        assert "".join(text[a:b] for a, b, *_ in found) == text
        assert sum(n for *_, n, _ in found) == len(text.split())
