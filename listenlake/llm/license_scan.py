"""Find license notices in texts, exactly and with spelling errors.

Two searches run over the lower-cased words of each whole text:

- phrases, whose words must stand consecutively;
- notices, short sentences found with up to ``errors`` inserted, deleted or replaced
  characters. A notice is split into ``errors + 1`` pieces. Whatever the errors are, one
  piece is left intact (the pigeonhole principle), so an automaton looks for all pieces at
  once, and bounded-error matching runs only around the pieces it finds.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from listenlake.llm.text import add_text_columns, letter_words
from listenlake.sources.tables import table_path

# License names and the labels they stand for.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Sentences by which texts declare a license, in lower-case words.
NOTICES = {
    "licensed under the apache license": "apache",
    "licensed under the gnu general public license": "gpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}


@dataclass(frozen=True)
class Notice:
    text: str
    label: str
    errors: int


def notices_with_errors(notices: dict[str, str] = NOTICES, letters_per_error: int = 10) -> list[Notice]:
    """Notices that may hold one error for every so many characters."""
    return [Notice(text, label, len(text) // letters_per_error) for text, label in notices.items()]


class NoticeSearch:
    """Bounded-error search for many notices in one text."""

    def __init__(self, notices: list[Notice]):
        self.notices = notices
        self.seeds = ahocorasick.Automaton()
        at: dict[str, list[tuple[int, int]]] = {}
        for k, notice in enumerate(notices):
            step = len(notice.text) / (notice.errors + 1)
            cuts = [round(i * step) for i in range(notice.errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                at.setdefault(notice.text[a:b], []).append((k, a))
        for piece, places in at.items():
            self.seeds.add_word(piece, (len(piece), places))
        if at:
            self.seeds.make_automaton()
        # The next match is tightened (?e); the best one of a window (?b) would hide those before it.
        self.patterns = [regex.compile(f"(?e)(?:{regex.escape(n.text, literal_spaces=True)}){{e<={n.errors}}}")
                         for n in notices]

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(notice, start, end, errors) of each verified place, none reported twice."""
        windows: dict[int, list[list[int]]] = {}
        if self.notices:
            for end, (size, places) in self.seeds.iter(text):
                for k, offset in places:
                    notice = self.notices[k]
                    start = end + 1 - size - offset
                    lo, hi = max(0, start - notice.errors), start + len(notice.text) + notice.errors
                    runs = windows.setdefault(k, [])
                    if runs and lo <= runs[-1][1]:
                        runs[-1] = [min(lo, runs[-1][0]), max(hi, runs[-1][1])]
                    else:
                        runs.append([lo, hi])
        return [(k, m.start(), m.end(), sum(m.fuzzy_counts))
                for k, runs in windows.items() for lo, hi in runs for m in self.patterns[k].finditer(text, lo, hi)]


_SPAN = StructType([StructField("label", StringType(), False), StructField("first_word", LongType(), False),
                    StructField("last_word", LongType(), False), StructField("errors", LongType(), False)])
_FIELDS = [StructField("n_words", LongType(), False), StructField("phrases", ArrayType(_SPAN, False), False),
           StructField("notices", ArrayType(_SPAN, False), False)]


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: list[Notice] | None = None) -> DataFrame:
    """``docs`` with the license phrases and notices of each whole text.

    Adds ``n_words`` and two lists of spans: ``phrases`` with every place where a phrase's
    words stand consecutively, and ``notices`` with the places found by bounded-error
    search. A span holds its label, its first and last word (from 0) and its number of
    wrong characters. Null and empty texts have no words and no spans. Existing columns of
    these names are replaced.
    """
    notices = notices_with_errors() if notices is None else notices

    def start():
        search = NoticeSearch(notices)
        wanted = [(f" {phrase} ".encode(), phrase.count(" "), label) for phrase, label in phrases.items()]

        def work(texts: list[bytes], _: pa.RecordBatch) -> list:
            counts, exact, near = [], [], []
            for text in texts:
                words = letter_words(text)
                line = b" " + b" ".join(words) + b" "
                spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
                before = lambda at: int(np.searchsorted(spaces, at))  # the number of spaces before a place
                counts.append(len(words))
                spans = []
                for phrase, more, label in wanted:
                    at = line.find(phrase)
                    while at >= 0:
                        first = before(at)
                        spans.append({"label": label, "first_word": first, "last_word": first + more, "errors": 0})
                        at = line.find(phrase, at + 1)
                exact.append(sorted(spans, key=lambda s: (s["first_word"], s["label"])))
                # One character for each byte, so that positions agree.
                near.append([{"label": search.notices[k].label, "first_word": max(0, before(a + 1) - 1),
                              "last_word": max(0, before(b) - 1), "errors": errors}
                             for k, a, b, errors in search.find(line.decode("latin-1"))])
            kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                       ("errors", pa.int64())]))
            return [pa.array(counts, pa.int64()), pa.array(exact, kind), pa.array(near, kind)]
        return work

    return add_text_columns(docs, text_col, _FIELDS, start)


def document_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license labels of each document, with the places of plain license names."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = scan_licenses(docs)
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans)), ",")
    starts = F.col("phrases.first_word")
    # A place without errors is certain; each error takes off its share of a notice's allowance.
    sure = F.transform("notices", lambda s: 1 / (1 + s["errors"].cast(DoubleType())))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(sure), F.lit(0.0))).alias("score"))
