"""Find and remove benchmark passages in documents by their word n-grams.

Benchmark items are cut into windows of ``n`` consecutive words; an item of fewer words is
one window. The windows form a hash set that every task holds. Documents are scanned once:
a rolling hash picks the positions that may match, and the words themselves are compared
before a position counts.

The benchmark is a stated query set. It is sent to the tasks in blocks of a bounded number
of words, so a benchmark of any size works. Documents are scanned once for each block, and
what is found is stored before the next one, so a task holds the windows of one block only.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from listenlake.llm.stage import stage
from listenlake.llm.text import add_text_columns, letter_words, slices_by_bytes
from listenlake.sources.tables import table_path

BLOCK_WORDS = 200_000
_FIELDS = {"n_words": LongType(), "hit_from": ArrayType(LongType(), False), "hit_to": ArrayType(LongType(), False),
           "hit_items": ArrayType(StringType(), False)}


class WindowSet:
    """The windows of some benchmark items, by length, over numbered words (0: any other word)."""

    def __init__(self, items: list[tuple[str | None, bytes]], n: int):
        self.words: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in letter_words(text)], np.int64)
            size = min(n, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                self.items[size][ids[i:i + size].tobytes()].update([item] if item is not None else [])
        self.items = {size: dict(found) for size, found in self.items.items()}
        rng = np.random.default_rng(7)
        self.marks = rng.integers(1, 2**63, len(self.words) + 1, np.uint64)
        self.hashes = {size: np.unique(self.hash(np.frombuffer(b"".join(found), np.int64), size)[::size])
                       for size, found in self.items.items()}

    def hash(self, ids: np.ndarray, size: int) -> np.ndarray:
        """A hash of each run of ``size`` consecutive words."""
        marks = self.marks[ids]
        total = np.zeros(len(ids) - size + 1, np.uint64)
        for j in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + marks[j:len(ids) - size + 1 + j]
        return total

    def find(self, ids: np.ndarray) -> list[tuple[int, int, set[str]]]:
        """(position, length, items) of every window that occurs in ``ids``."""
        hits = []
        others = np.concatenate(([0], np.cumsum(ids == 0)))
        for size, found in self.items.items():
            if len(ids) < size:
                continue
            known = np.flatnonzero(others[size:] == others[:-size])
            if not len(known):
                continue
            hashes = self.hash(ids, size)[known]
            at = np.minimum(np.searchsorted(self.hashes[size], hashes), len(self.hashes[size]) - 1)
            for i in known[self.hashes[size][at] == hashes]:
                if (items := found.get(ids[i:i + size].tobytes())) is not None:
                    hits.append((int(i), size, items))
        return hits


def _scan(windows: WindowSet, texts: list[bytes], before: list) -> list:
    """n_words, hit_from, hit_to and hit_items of each text; ``before`` holds earlier blocks' finds."""
    counts, starts, ends, items = [], [], [], []
    for lo, hi in slices_by_bytes(texts):
        words = []
        offsets = [0]
        for text in texts[lo:hi]:
            words += letter_words(text)
            words.append(b"")  # no window reaches over the end of a text
            offsets.append(len(words))
        ids = np.fromiter(map(windows.words.get, words, repeat(0)), np.int64, len(words))
        found = defaultdict(list)
        for i, size, which in windows.find(ids):
            found[int(np.searchsorted(offsets, i, "right")) - 1].append((i, size, which))
        for k in range(hi - lo):
            counts.append(offsets[k + 1] - offsets[k] - 1)
            old_from, old_to, old_items = before[lo + k] if before else ((), (), ())
            runs: list[list[int]] = []
            spans = [(i - offsets[k], i - offsets[k] + size) for i, size, _ in found.get(k, ())]
            for a, b in sorted([*spans, *zip(old_from, old_to)]):
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = max(b, runs[-1][1])
                else:
                    runs.append([a, b])
            starts.append([a for a, _ in runs])
            ends.append([b for _, b in runs])
            items.append(sorted(set(old_items).union(*[which for _, _, which in found.get(k, ())])))
    return [pa.array(counts, pa.int64()), pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64())),
            pa.array(items, pa.list_(pa.string()))]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", prefix: str = "",
                            block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``; ``hit_from`` and ``hit_to``, the merged word ranges that windows
    cover (from 0, end exclusive); and ``hit_items``, the ids of the items as sorted
    strings. The names get ``prefix``, and columns of these names are replaced. Null and
    empty texts have no words and no hits. Items without words match nothing; the windows
    of an item without an id are hits that name no item. An empty benchmark leaves every
    text clean.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    # A word takes two bytes at least, with its separator.
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / 2 / block_words))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        sent = docs.sparkSession.sparkContext.broadcast([(r.item, (r.text or "").encode()) for r in part.collect()])
        before = [prefix + name for name in _FIELDS][1:] if block else []

        def start(sent=sent, before=before):
            windows = WindowSet(sent.value, n)
            return lambda texts, batch: _scan(windows, texts, list(zip(*[batch.column(c).to_pylist() for c in before])))

        new = {f"__next_{name}" if block else prefix + name: kind for name, kind in _FIELDS.items()}
        docs = add_text_columns(docs, text_col, [StructField(name, kind, False) for name, kind in new.items()], start)
        if block:
            docs = docs.drop(*[prefix + name for name in _FIELDS]).withColumnsRenamed(
                {f"__next_{name}": prefix + name for name in _FIELDS})
        if block < blocks - 1:
            names = docs.columns  # files don't take names that differ only in case
            docs = stage(docs.toDF(*[f"_{i}" for i in range(len(names))]), "benchmark-passages").toDF(*names)
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10, text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns."""
    found = find_benchmark_passages(docs, benchmark, n, text_col, prefix="__found_")
    return found.where(F.size("__found_hit_from") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def cut_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` with the benchmark passages cut out of the texts; clean texts stay as they are.

    What follows a word up to the next one goes with it.
    """
    found = find_benchmark_passages(docs, benchmark, n, text_col, prefix="__found_")
    text, mark = F.col(f"`{text_col}`"), r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    pieces = F.regexp_extract_all(text, F.lit(f"[^{mark}]+[{mark}]*"), F.lit(0))
    spans = F.arrays_zip(F.col("__found_hit_from").alias("a"), F.col("__found_hit_to").alias("b"))
    left = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (s["a"] <= i) & (i < s["b"])))
    cut = F.when(F.size("__found_hit_from") == 0, text).otherwise(F.array_join(left, ""))
    return found.select(*[cut.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])


def benchmark_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    n_hit = F.aggregate(F.zip_with("hit_from", "hit_to", lambda a, b: b - a), F.lit(0).cast("long"), lambda s, x: s + x)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_from") > 0).alias("contaminated"))
