"""SimHash near-duplicates: 64-bit fingerprints, linked when few bits differ.

Fingerprints are compared only within buckets that are sure to bring together every pair
within ``max_bits`` (3 at most):

- The 64 bits are cut into four segments. Three wrong bits leave one segment intact.
- The other 48 bits are cut into 23 and 25. Either the 23 hold at most two wrong bits, and
  then the words share a Golay codeword index nearby (``golay.nearby``), or the 25 are
  intact.

So a fingerprint gets about 25 keys of 28 bits or more. Every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from listenlake.llm import golay
from listenlake.operators.components import connected_components
from listenlake.llm.stage import stage
from listenlake.llm.text import add_text_columns, slices_by_bytes, space_words
from listenlake.sources.tables import table_path

SEED = 42
_BYTES_LOW_BIT = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes, size: int) -> np.ndarray:
    words = space_words(text)
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else [], np.uint64)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - size + 1)


def fingerprints(texts: list[bytes], size: int) -> np.ndarray:
    """The SimHash of each text: a bit is set if over half of the shingle hashes set it."""
    found = np.zeros(len(texts), np.uint64)
    for lo, hi in slices_by_bytes(texts):
        each = [_shingle_hashes(text, size) for text in texts[lo:hi]]
        full = [k for k, hashes in enumerate(each) if len(hashes)]
        if not full:
            continue
        counts = np.array([len(each[k]) for k in full])
        hashes = np.concatenate([each[k] for k in full])
        # Eight counters of a byte are added at once, over runs of at most 255 hashes.
        starts = np.cumsum(counts) - counts
        runs = np.concatenate([np.arange(s, s + n, 255) for s, n in zip(starts, counts)])
        first_run = np.searchsorted(runs, starts)
        total = np.zeros(len(full), np.uint64)
        for bit in range(8):
            sums = np.add.reduceat(hashes >> np.uint64(bit) & _BYTES_LOW_BIT, runs)
            ones = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
            for byte in range(8):
                total |= (2 * ones[:, byte] > counts).astype(np.uint64) << np.uint64(8 * byte + bit)
        found[lo + np.array(full)] = total
    return found


def add_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = 3, name: str = "simhash") -> DataFrame:
    """``docs`` with the 64-bit SimHash of each whole text as a signed long.

    Texts of fewer words than a shingle are one shingle. Null, empty and blank texts have
    the fingerprint 0.
    """
    return add_text_columns(docs, text_col, [StructField(name, LongType(), False)], lambda: lambda texts, _: [
        pa.array(fingerprints(texts, shingle_words).view(np.int64))])


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: two fingerprints within 3 bits share a key."""
    prints = prints.view(np.uint64)
    rows, keys = [], []
    for segment in range(4):
        shift = np.uint64(16 * segment)
        intact = (prints >> shift & np.uint64(0xFFFF)).astype(np.int64)
        rest = (prints & ((np.uint64(1) << shift) - np.uint64(1))
                | (prints >> shift >> np.uint64(16)) << shift).astype(np.int64)
        near = np.sort(golay.nearby(rest & (1 << golay.BITS) - 1), axis=1)
        fresh = np.ones(near.shape, bool)
        fresh[:, 1:] = near[:, 1:] != near[:, :-1]
        row = np.nonzero(fresh)[0]
        rows += [row, np.arange(len(prints))]
        keys += [(segment * 2 << 41) | intact[row] << 25 | near[fresh], (segment * 2 + 1 << 41) | intact << 25 | rest >> golay.BITS]
    return np.concatenate(rows), np.concatenate(keys)


def _search(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what is within ``max_bits``, one for each fingerprint reached."""
    links, left = [], prints[1:]
    queue = [prints[0]]
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        at = queue.pop()
        near = np.bitwise_count(left ^ at) <= max_bits
        links += [(int(at), int(x)) for x in left[near]]
        queue += list(left[near])
        left = left[~near]
    return links


def bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within buckets; rows are sorted by key. They connect all that is connected within
    a bucket, with fewer links than fingerprints."""
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    starts = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    sizes = np.diff(np.append(starts, len(keys)))
    first = prints[starts][group]
    near = np.bitwise_count(first ^ prints) <= max_bits
    whole = np.add.reduceat(near.astype(np.int64), starts) == sizes
    star = whole[group] & ~new
    more = [_search(prints[starts[g]:starts[g] + sizes[g]], max_bits) for g in np.flatnonzero(~whole & (sizes > 2))]
    more = np.array([x for links in more for x in links], np.uint64).reshape(-1, 2)
    return np.concatenate((first[star], more[:, 0])), np.concatenate((prints[star], more[:, 1]))


def link_fingerprints(prints: DataFrame, col: str, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect every two of the distinct fingerprints within ``max_bits`` bits.

    Pairs that other links already connect within a bucket are left out, so a large group
    of near copies gives about as many links as members, not all its pairs. A task holds
    eight bytes for each member of a bucket.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            if len(values):
                rows, keys = bucket_keys(values)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "simhash"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        held: list[tuple[np.ndarray, np.ndarray]] = []  # the last bucket so far, in pieces
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            values = values.view(np.uint64)
            if held and held[0][0][0] == keys[-1]:
                held.append((keys, values))
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            held.append((keys[:last], values[:last]))
            yield _batch(held)
            held = [(keys[last:].copy(), values[last:].copy())]
        if held:
            yield _batch(held)

    def _batch(pieces: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, values = (np.concatenate([p[i] for p in pieces]) for i in (0, 1))
        a, b = bucket_links(keys, values, max_bits) if len(keys) else (values, values)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (prints.select(F.col(col)).where(F.col(col).isNotNull()).distinct().mapInArrow(keyed, "key long, simhash long")
            .repartition("key").sortWithinPartitions("key", "simhash").mapInArrow(linked, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """(id, simhash, component_id) of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach. Equal fingerprints are handled
    once, however many documents share them. Texts without words share the fingerprint 0
    and so one group. Rows without an id take part but never name a group that has an id.
    """
    marked = stage(add_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text",
                                   shingle_words).select("id", "simhash"), "simhashes")
    nodes = stage(marked.groupBy("simhash").agg(F.min("id").alias("least")), "simhash-nodes")
    parts = connected_components(link_fingerprints(nodes, "simhash", max_bits), "a", "b")
    rooted = stage(nodes.join(parts, nodes["simhash"] == parts["node"], "left").select(
        "simhash", "least", F.coalesce("component", "simhash").alias("root")), "simhash-roots")
    names = stage(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "simhash-groups")
    named = stage(rooted.join(names, "root").select("simhash", "component_id"), "simhash-names")
    return marked.join(named, "simhash").select(F.col("id").alias(id_col), "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Id and fingerprint tell documents apart, so a text stays when another one under its id is
    a copy. Rows that repeat a kept document's id in its group stay, and so do rows without an id.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    copies = stage(groups.where(F.col(id_col) != F.col("component_id")).select(
        F.col(id_col).alias("__copy"), F.col("simhash").alias("__copied")).distinct(), "copies")
    marked = add_fingerprint(docs, text_col, shingle_words, "__simhash")
    # Merged at every size, so that a small corpus shows what a large one costs.
    return marked.join(copies.hint("merge"), (F.col(f"`{id_col}`") == F.col("__copy")) & (F.col("__simhash") == F.col("__copied")),
                       "left_anti").drop("__simhash")


def simhash_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of each document and the near-duplicate group it belongs to."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
