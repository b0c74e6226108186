"""How far the word use of each source is from that of the other sources in its language.

A language's vocabulary holds the terms of at least ``min_documents`` of its documents. It is
cut into sections of sorted terms, and each section is built into a minimal transducer
(``transducer``). All texts are then read once more and counted against it: a task numbers
the different terms of some megabytes of text and sends them, with their counts by source, to
the sections they fall into. A section gives each term its ordinal, drops what is not in
the vocabulary, and keeps one count for each source and ordinal. So memory depends on the
size of a section, not on that of the vocabulary or of a source.

Shares are whole numbers of billionths, so all results are exact.
"""

from __future__ import annotations

import heapq
import math
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.llm.packing import pack, unpack, unpack_bytes
from listenlake.llm.stage import stage
from listenlake.llm.text import text_blocks
from listenlake.llm.transducer import Transducer
from listenlake.sources.tables import table_path

SECTION_TERMS = 1 << 17
_SECTION_COUNTS = 1 << 22  # of all sources, for the terms of one section
_BLOCK_BYTES = 8 << 20
_UNIT = 1_000_000_000

_LETTERS = string.ascii_letters.encode()
# A-Z become a-z; everything else in ASCII becomes a space.
_TERMS = bytes(32 if c < 128 and c not in _LETTERS else c | 32 if c < 128 else c for c in range(256))

_SECTION = "section long, lang string, first binary, size int, arcs binary, targets binary, numbers binary, final binary"
_SENT = "section long, arcs binary, targets binary, numbers binary, final binary, terms binary, term binary, source binary, counts binary"


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_TERMS).split()


def vocabulary(docs: DataFrame, min_documents: int = 3) -> DataFrame:
    """(lang, term): the terms, as UTF-8 bytes, of at least ``min_documents`` documents of each language."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lo, texts in text_blocks(batch.column("text"), _BLOCK_BYTES):
                found: dict[str, Counter] = defaultdict(Counter)
                for lang, text in zip(langs[lo:], texts):
                    found[lang].update(set(terms_of(text)))
                for lang, terms in found.items():
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()),
                                                      pa.array(list(terms.values()), pa.int64())], ["lang", "term", "n"])

    return docs.select("lang", "text").mapInArrow(find, "lang string, term binary, n long").groupBy("lang", "term").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_documents).select("lang", "term")


def build_sections(kept: DataFrame, terms: int) -> DataFrame:
    """The vocabulary as transducers of at most ``terms`` terms, each of one language."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def section() -> pa.RecordBatch:
            row = [next(numbers), lang, held[0], len(held), *Transducer.of(held).packed()]
            return pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)

        numbers = count(TaskContext.get().partitionId() << 32)

        lang, held = None, []
        for batch in batches:
            for of, term in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held and (of != lang or len(held) == terms):
                    yield section()
                    held = []
                lang = of
                held.append(term)
        if held:
            yield section()

    names = ["section", "lang", "first", "size", "arcs", "targets", "numbers", "final"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.binary(), pa.int32()] + [pa.binary()] * 4)))
    parts = max(1, math.ceil(kept.count() / terms))
    return kept.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term").mapInArrow(build, _SECTION)


def _count_terms(docs: DataFrame, cuts: dict[str, tuple[list[int], list[bytes]]], sources: dict[str, dict[str, int]]) -> DataFrame:
    """The terms of some megabytes of text at a time, each with its counts by source, by section."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, names = (np.array(batch.column(c).to_pylist(), object) for c in ("lang", "source"))
            for lo, texts in text_blocks(batch.column("text"), _BLOCK_BYTES):
                for lang in set(langs[lo:lo + len(texts)]) & set(cuts):
                    mine = np.flatnonzero(langs[lo:lo + len(texts)] == lang).tolist()
                    yield from deal(lang, [texts[i] for i in mine], [sources[lang][names[lo + i]] for i in mine])

    def deal(lang: str, texts: list[bytes], owners: list[int]) -> Iterator[pa.RecordBatch]:
        number: dict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        tokens = [np.fromiter(map(number.__getitem__, terms_of(t)), np.int32) for t in texts]
        if not number:
            return
        terms = sorted(number)
        place = np.empty(len(terms), np.int64)
        place[[number[t] for t in terms]] = np.arange(len(terms))
        owner = np.repeat(np.array(owners, np.int64), [len(t) for t in tokens])
        pairs, n = np.unique(place[np.concatenate(tokens)] * len(sources[lang]) + owner, return_counts=True)
        term, source = np.divmod(pairs, len(sources[lang]))
        sections, firsts = cuts[lang]
        # What sorts before the first section is in no vocabulary.
        starts = [bisect_left(terms, first) for first in firsts] + [len(terms)]
        ends = np.searchsorted(term, starts)
        for k, section in enumerate(sections):
            a, b = ends[k], ends[k + 1]
            if a < b:
                row = [section, None, None, None, None, pack(np.frombuffer(b"\n".join(terms[starts[k]:starts[k + 1]]), np.uint8)),
                       pack((term[a:b] - starts[k]).astype(np.int32)), pack(source[a:b].astype(np.int32)), pack(n[a:b])]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, [pa.int64()] + [pa.binary()] * 8)], _SENT_NAMES)

    return docs.select("lang", "source", "text").mapInArrow(find, _SENT)


_SENT_NAMES = [field.split()[0] for field in _SENT.split(", ")]


def recount(docs: DataFrame, sections: DataFrame, cuts: dict, sizes: dict[int, tuple[str, int]], sources: dict) -> DataFrame:
    """(section, lang, transducer, counts, totals): occurrences of each term in each source of its language,
    as a packed matrix, and their sum for each source."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([section], pa.int64()), pa.array([sizes[section][0]]), *(pa.array([x], pa.binary()) for x in parts), pa.array([pack(counts)], pa.binary()),
                 pa.array([counts.sum(axis=1)], pa.list_(pa.int64()))],
                ["section", "lang", "arcs", "targets", "numbers", "final", "counts", "totals"])

        section, parts, counts, built = None, [], None, None
        for batch in batches:
            for k in range(batch.num_rows):
                row = [batch.column(c)[k].as_py() for c in _SENT_NAMES]
                if row[0] != section:  # the section's own row comes first
                    if section is not None:
                        yield done()
                    section, parts = row[0], row[1:5]
                    lang, size = sizes[section]
                    built, counts = Transducer.unpacked(parts), np.zeros((len(sources[lang]), size), np.int64)
                if row[5] is not None:
                    ordinal = built.ordinals(unpack_bytes(row[5]).split(b"\n"))[unpack(row[6], np.int32)]
                    inside = ordinal >= 0
                    counts[unpack(row[7], np.int32)[inside], ordinal[inside]] += unpack(row[8], np.int64)[inside]
        if section is not None:
            yield done()

    own = sections.select("section", "arcs", "targets", "numbers", "final", *[F.lit(None).cast("binary").alias(c) for c in _SENT_NAMES[5:]])
    return own.union(_count_terms(docs, cuts, sources)).repartition(len(sizes), "section").sortWithinPartitions(
        "section", F.col("arcs").isNull()).mapInArrow(
        add, "section long, lang string, arcs binary, targets binary, numbers binary, final binary, counts binary, totals array<long>")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), without numbers that exceed 64 bits."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):  # nine decimal places, three at a time
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return 1 + whole


def _compare(counted: DataFrame, sizes: dict[int, tuple[str, int]], starts: dict[int, int], sources: dict[str, dict[str, int]],
             totals: dict[str, np.ndarray], top_terms: int) -> DataFrame:
    """(lang, source, item, place, value), added up over the sections of a task. ``place`` is the ordinal
    of a term, null for another source."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = {lang: np.zeros((len(of), len(of)), np.int64) for lang, of in sources.items()}
        most: dict[tuple[str, str], list[tuple[int, int, str]]] = defaultdict(list)
        for batch in batches:
            for k in range(batch.num_rows):
                section, *parts = (batch.column(c)[k].as_py() for c in ("section", "arcs", "targets", "numbers", "final", "counts"))
                lang, size = sizes[section]
                counts = unpack(parts.pop(), np.int64).reshape(-1, size)
                built, share = Transducer.unpacked(parts), shares(counts, totals[lang][:-1, None])
                whole = shares(counts.sum(axis=0), totals[lang][-1])
                for s, name in enumerate(sources[lang]):
                    away = share[s] - share
                    apart[lang][s] += (away * away // share).sum(axis=1)
                    more = np.flatnonzero((counts[s] > 0) & (share[s] > whole))
                    value = (share[s, more] - whole[more]) ** 2 // whole[more]
                    best = np.argsort(-value, kind="stable")[:top_terms]
                    found = [(-int(value[i]), starts[section] + int(more[i]), built.term(int(more[i])).decode()) for i in best]
                    most[lang, name] = heapq.nsmallest(top_terms, most[lang, name] + found)
        for lang, of in sources.items():
            for s, name in enumerate(of):
                rows = [(lang, name, item, None, int(n)) for item, n in zip(of, apart[lang][s]) if n]
                rows += [(lang, name, term, place, -value) for value, place, term in most[lang, name]]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.string()] * 3 + [pa.int64()] * 2)],
                                                     ["lang", "source", "item", "place", "value"])

    return counted.drop("totals").mapInArrow(compare, "lang string, source string, item string, place long, value long")


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_documents: int = 3, top_terms: int = 200, section_terms: int = SECTION_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    A source's share of a term is p = 1 + floor(10**9 * (count + 1) / (N + V)), with N the
    occurrences of all V kept terms in the source. Two shares differ by
    floor((p - q)**2 / q). Part ``pair`` gives each other source of the language and the sum of
    differences over all kept terms. Part ``term`` gives the ``top_terms`` terms that the source
    uses most above the language as a whole. Ties rank by the item's bytes.

    Null texts, languages and sources count as empty ones. A source without terms has its
    pairs, a language with one source has none, and an empty table gives no rows. The list
    of sources passes through the Spark driver: the result has a row for every two of them.
    """
    empty = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    docs = docs.select(empty(lang_col).alias("lang"), empty(source_col).alias("source"), F.col(f"`{text_col}`").alias("text"))
    groups = stage(docs.select("lang", "source").distinct(), "sources")
    sources: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, source in groups.orderBy("lang", "source").collect():
        sources[lang][source] = len(sources[lang])
    widest = max(map(len, sources.values()), default=1)
    section_terms = max(1, min(section_terms, _SECTION_COUNTS // widest))

    sections = stage(build_sections(stage(vocabulary(docs, min_documents), "vocabulary"), section_terms), "sections")
    known = sorted(((r["lang"], bytes(r["first"]), r["size"], r["section"]) for r in sections.select("lang", "first", "size", "section").collect()))
    cuts, sizes, starts, terms = defaultdict(lambda: ([], [])), {}, {}, Counter()
    for lang, first, size, section in known:
        cuts[lang][0].append(section)
        cuts[lang][1].append(first)
        sizes[section], starts[section] = (lang, size), terms[lang]
        terms[lang] += size
    pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").where(F.col("source") != F.col("item"))
    sources, cuts = dict(sources), dict(cuts)  # a defaultdict would take a missing language for an empty one
    if not known:
        found = docs.sparkSession.createDataFrame([], "lang string, source string, item string, place long, value long")
    else:
        counted = stage(recount(docs, sections, cuts, sizes, sources), "term-counts")
        totals = {lang: np.zeros(len(of) + 1, np.int64) for lang, of in sources.items()}
        for lang, source, n in counted.select("lang", F.posexplode("totals")).groupBy("lang", "pos").agg(F.sum("col")).collect():
            totals[lang][source] = n
        for lang, of in totals.items():
            of[-1] = of.sum()
            of += terms[lang]
        found = stage(_compare(counted, sizes, starts, sources, totals, top_terms), "divergences")
    sums = found.where(F.col("place").isNull()).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    group = Window.partitionBy("lang", "source")
    apart = pairs.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn(
        "rank", F.row_number().over(group.orderBy(F.desc("value"), "item")))
    most = found.where(F.col("place").isNotNull()).withColumn(
        "rank", F.row_number().over(group.orderBy(F.desc("value"), "place"))).where(F.col("rank") <= top_terms)
    return apart.union(most.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word use of every source of ``documents`` against the others of its language."""
    return source_divergence(spark.read.parquet(table_path(tables_dir, "documents")))
