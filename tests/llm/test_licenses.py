"""License templates on texts made up for the tests, and the phrases against a plain word-by-word search."""

import os

import pytest
from pyspark.sql import functions as F

from churnlens.llm import licenses, queries
from churnlens.llm.words import word_line


def labels(text, *markups):
    found, covered = licenses.license_places(word_line(text.encode()), [licenses.Automaton(licenses.Template(str(i), "t", m)) for i, m in enumerate(markups)])
    return [(p["label"], p["first"], p["words"]) for p in found], covered


def test_optional_and_replaceable_wording():
    markup = "made by <<var;words=1-3>> under <<beginOptional>>the <<beginOptional>>new<<endOptional>> terms of<<endOptional>> this license"
    for text, words in [("Made by me, under this license", 6), ("made by A B C under the terms of THIS-LICENSE!", 11), ("made by under under the new terms of this license", 10)]:
        assert labels(f"x {text} y", markup) == ([("0", 1, words)], words)
    for text in ["made by under this license", "made by a b c d under this license", "made by a under the this license", "made by a under new terms of this license", "made by a under this old license"]:
        assert labels(text, markup) == ([], 0)


def test_overlapping_passages_cover_their_words_once():
    assert labels("a b a b a c", "a b a", "b a c") == ([("0", 0, 3), ("0", 2, 3), ("1", 3, 3)], 6)


@pytest.mark.parametrize("markup", ["<<var;words=0-2>> a", "a <<beginOptional>>b<<endOptional>>"])
def test_templates_need_fixed_ends(markup):
    with pytest.raises(ValueError):
        licenses.Automaton(licenses.Template("x", "t", markup))


def test_known_license_texts(spark):
    import re

    texts = {t.label + " " + t.name: re.sub(r"<<var;words=(\d)-\d+>>", lambda m: " Jane Doe " if m[1] == "1" else " ", t.markup).replace("<<beginOptional>>", "").replace("<<endOptional>>", "")
             for t in licenses.TEMPLATES}
    found = licenses.find_licenses(spark.createDataFrame([*texts.items(), ("altered", texts["mit text"].replace("free of charge", "for a charge"))], "doc_id string, text string"))
    got = {r["doc_id"]: {p["label"] for p in r["places"]} for r in found.collect()}
    assert got.pop("altered") == set() and all(name.split()[0] in got[name] for name in texts)


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "under the MIT License"), (2, "under the MIT License"), (2, "under the MIT License"), (3, "a " * 200_000 + "cc by nc"), (4, "—under— the mit license")]
    table = spark.createDataFrame([(*r, 5, "c") for r in rows], "doc_id long, text string, n_words long, places string")
    got = [(r["doc_id"], r["n_words"], [(p["first"], p["words"]) for p in r["places"]]) for r in licenses.find_licenses(table).collect()]
    assert got == [(1, 0, []), (1, 0, []), (None, 4, [(0, 4)]), (2, 4, [(0, 4)]), (2, 4, [(0, 4)]), (3, 200_003, [(200_000, 3)]), (4, 4, [])]
    assert licenses.find_licenses(table.limit(0)).count() == 0


def test_phrases_match_a_word_by_word_search(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    words = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    expected = {}
    for doc_id, found in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", words).collect():
        places = [(i, t.label) for i in range(len(found)) for t in licenses.PHRASES if found[i : i + len(t.markup.split())] == t.markup.split()]
        expected[doc_id] = (len(found), len(places), places[0][0] if places else None, places[-1][0] if places else None, ",".join(sorted({p[1] for p in places})))
    rows = queries.license_statements(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == expected and any(r["n_base"] for r in rows)
    assert all(set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""} and 0 <= r["score"] <= 1 for r in rows)
