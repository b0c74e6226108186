"""License phrases against a plain search; notices with planted spelling errors."""

import random
import time

import pytest
from pyspark.sql import functions as F

from listenlake.llm import license_scan
from tests.llm.test_decontaminate import words


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["MIT", "license", "Apache", "cc", "by", "gnu", "general", "public", "the", "mit"]
    docs = [(i, rng.choice(["-", " ", ".\n"]).join(rng.choice(vocabulary) for _ in range(rng.randrange(40)))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, "The GNU General Public License, CC-BY and cc by; MIT license mit license"),
             (903, "x " * 50_000 + "Apache License")]
    found = license_scan.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"))
    for r in found.collect():
        w = words(dict(docs)[r.doc_id])
        want = sorted((i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(w))
                      if w[i:i + len(phrase.split())] == phrase.split())
        assert (r.n_words, [(s.first_word, s.label) for s in r.phrases]) == (len(w), want)


@pytest.mark.parametrize("seed", range(5))
def test_every_notice_is_found_within_its_errors(seed):
    rng = random.Random(seed)
    notices = license_scan.notices_with_errors()
    search = license_scan.NoticeSearch(notices)
    for k, notice in enumerate(notices):
        text = list(notice.text)
        for _ in range(notice.errors):  # invented misspellings
            at = rng.randrange(len(text))
            text[at:at + 1] = rng.choice([[], ["#"], [text[at], "#"]])
        line = " some words before " + "".join(text) + " and after "
        assert any(found == k and errors <= notice.errors for found, _, _, errors in search.find(line))
    assert search.find(" the license of this dance hall is on the wall ") == []


def test_adjacent_notices_are_all_found():
    search = license_scan.NoticeSearch(license_scan.notices_with_errors())
    found = search.find(" all rights reserve all rights reserved ")  # an invented misspelling
    assert [(start, errors) for _, start, _, errors in found] == [(1, 1), (20, 0)]


def test_labels_of_documents(spark, tmp_path):
    rows = [(1, "Licensed undr the Apache Licnse v2"), (2, "MIT License"), (3, "nothing here"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in license_scan.document_licenses_job(spark, str(tmp_path)).collect()}
    assert (got[1].base_labels, got[1].labels, got[1].n_base, got[1].first_word) == ("", "apache", 0, None)
    assert (got[2].base_labels, got[2].labels, got[2].last_word, got[2].score) == ("mit", "mit", 0, 1.0)
    assert got[3].labels == got[4].labels == "" and got[4].n_words == 0 and got[3].score == 0


def test_long_text_full_of_notices(spark):
    """Places are looked up, not counted from the start of the text for each one."""
    n = 100_000
    docs = spark.createDataFrame([(1, "all rights reserved and more " * n), (2, None)], "doc_id long, text string")
    start = time.monotonic()
    found = {r["doc_id"]: tuple(r)[1:] for r in license_scan.scan_licenses(docs).select(
        "doc_id", "n_words", F.size("notices"), F.array_max("notices.first_word"), F.array_max("notices.last_word")).collect()}
    assert time.monotonic() - start < 60
    assert found == {1: (5 * n, n, 5 * (n - 1), 5 * (n - 1) + 2), 2: (0, 0, None, None)}
