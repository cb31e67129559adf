"""Delimited files in mixed encodings are classified and decoded correctly."""

from __future__ import annotations

import random
import re

import pytest

from tallyspark.sources.codebooks import read_variable_codebook, variable_catalogue

# Made-up codebook lines for the test, with umlauts so a wrong charset shows.
HEADER = "line_no\tvar_name\tlabel\tvar_type\n"
LINES = [
    "1\tA101\tNutzung: Chatbots genutzt\tNOMINAL\n",
    "2\tA601\tAlter in Jahren\tORDINAL\n",
    "3\tA602\tGeschlecht (männlich/weiblich/divers)\tNOMINAL\n",
    "4\tA401\tZufriedenheit: Gesamturteil über Bots\tORDINAL\n",
    "5\tA101\tNutzung: Chatbots schon einmal genutzt\tNOMINAL\n",
]


def _write(folder, name, text, encoding, bom=b""):
    path = folder / name
    path.write_bytes(bom + text.encode(encoding))
    return path


def _files(tmp_path):
    folder = tmp_path / "codebooks"
    folder.mkdir()
    _write(folder, "plain.tsv", HEADER + LINES[0], "utf-8")
    _write(folder, "bom.tsv", HEADER + LINES[1], "utf-8", b"\xef\xbb\xbf")
    _write(folder, "wide.tsv", HEADER + LINES[2] + LINES[4], "utf-16")
    _write(folder, "legacy.tsv", HEADER + LINES[3], "latin-1")
    return folder


def test_catalogue_from_files_keeps_the_later_line(spark, tmp_path):
    folder = _files(tmp_path)
    catalogue = variable_catalogue(read_variable_codebook(spark, str(folder)))
    got = {r["var_name"]: (r["label"], r["position"]) for r in catalogue.collect()}
    assert got["A101"] == ("Nutzung: Chatbots schon einmal genutzt", 1)
    assert got["A602"] == ("Geschlecht (männlich/weiblich/divers)", 3)
    assert got["A401"][0] == "Zufriedenheit: Gesamturteil über Bots"


def test_value_codebook_files_keep_codes_as_text(spark, tmp_path):
    from tallyspark.sources.codebooks import read_codebook_files, value_catalogue

    folder = tmp_path / "values"
    folder.mkdir()
    # Made-up answer labels for the test.
    head = "line_no\tvar_name\tresponse_code\tmeaning\n"
    _write(folder, "a.tsv", head + "1\tA602\t1\tmännlich\n2\tA602\t5.0\tkeine Angabe\n", "latin-1")
    _write(folder, "b.tsv", head + "3\tA602\t1\tMann\n", "utf-16")
    lines = read_codebook_files(spark, str(folder), "value_codebook")
    assert dict(lines.dtypes)["line_no"] == "bigint"
    assert sorted(r["response_code"] for r in lines.collect()) == ["1", "1", "5.0"]
    got = {(r["code"], r["meaning"]) for r in value_catalogue(lines).collect()}
    assert got == {(1.0, "Mann"), (5.0, "keine Angabe")}


def test_a_line_without_a_number_is_reported(spark, tmp_path):
    from tallyspark.sources.codebooks import read_codebook_files

    # Made-up answer label for the test, with a broken line number.
    _write(tmp_path, "b.tsv", "line_no\tvar_name\tresponse_code\tmeaning\nx\tA602\t2\tohne Zeile\n", "utf-16")
    with pytest.raises(Exception, match="without a line number in .*b.tsv"):
        read_codebook_files(spark, str(tmp_path), "value_codebook").collect()
