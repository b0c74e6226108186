"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

Vectors are scaled to length 1. In each of several tables, Gaussian projections are shifted
and cut into steps; vectors that fall into the same steps share a bucket. Only vectors of
one bucket, label and length are compared. With the default parameters, a pair at the threshold
shares a bucket with a chance of about 0.96, and closer pairs almost surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.components import connected_components
from listenlake.llm.stage import stage
from listenlake.sources.tables import table_path

TABLES, PROJECTIONS, STEP = 24, 16, 2.5
TILE = 1024


def _by_length(vectors: pa.Array, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and components of the vectors of each length; null components are not a number."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    for n in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == n)
        yield at, vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(at), n)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Each row at length 1, in doubles; a row without a direction is not finite."""
    with np.errstate(all="ignore"):
        found = vectors / np.abs(vectors).max(1, keepdims=True).astype(float)  # so that squares neither vanish nor overflow
        return found / np.linalg.norm(found, axis=1, keepdims=True)


def bucket_keys(unit: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, step: float = STEP) -> np.ndarray:
    """The bucket of each unit vector in each table."""
    rng = np.random.default_rng(11)
    lines = rng.standard_normal((unit.shape[1], tables * projections))
    cells = np.floor((unit @ lines + rng.uniform(0, step, tables * projections)) / step).astype(np.int64)
    odd = rng.integers(1, 2**62, projections, np.int64) | 1
    return ((cells.reshape(len(unit), tables, projections) * odd).sum(2) >> 31).astype(np.int32)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable position of each of ``n``, by links (a, b)."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if np.array_equal(low, root):
            return root
        root = low


def tile_links(ids: np.ndarray, sizes: np.ndarray, unit: np.ndarray, keys: np.ndarray, part: np.ndarray, pair: tuple[int, int],
               table: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, root, links) of one tile. A link counts as many times as there are copies of the other
    vector; one found in an earlier table is not counted again."""
    one, two = (np.flatnonzero(part == p) for p in pair)
    a, b = np.nonzero(unit[one] @ unit[two].T >= threshold)
    a, b = one[a], two[b]
    if pair[0] == pair[1]:
        a, b = a[a < b], b[a < b]
    root = _roots(len(ids), a, b)
    fresh = np.ones(len(a), bool)
    for t in range(table):
        fresh &= keys[a, t] != keys[b, t]
    a, b = a[fresh], b[fresh]
    links = np.bincount(np.concatenate((a, b)), sizes[np.concatenate((b, a))], len(ids)).astype(np.int64)
    told = (root != np.arange(len(ids))) | (links > 0)
    return ids[told], ids[root[told]], links[told]


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     threshold: float = 0.93) -> DataFrame:
    """(id, n_links, component_id, kept) of every row.

    ``n_links`` counts the other vectors of the same label found at a cosine of at least
    ``threshold``, ``component_id`` is the smallest id that links reach, and ``kept`` marks
    it. Vectors without a label, and vectors that are null, zero, or hold a null or
    non-finite component, link with nothing. Vectors of different lengths never link. Rows that
    repeat an id count as one vector.

    Equal vectors of a label are one class, which is compared once and counts with its size. A
    bucket of many classes is compared in tiles of about ``TILE`` by ``TILE``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))

    kind = np.float32 if rows.schema["vector"].dataType.elementType.simpleString() == "float" else np.float64

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found in _by_length(batch.column("vector"), kind):
                unit = _units(found)
                good = np.isfinite(unit).all(1)
                kept, raw = batch.take(pa.array(at[good])), [v.tobytes() for v in found[good]]
                keys = bucket_keys(unit[good])
                yield pa.RecordBatch.from_arrays(
                    [kept.column("id"), kept.column("label"), pa.array([blake2b(v, digest_size=16).digest() for v in raw], pa.binary()),
                     pa.array(raw, pa.binary()), pa.array(list(keys), pa.list_(pa.int32()))], ["id", "label", "digest", "vector", "keys"])

    marked = stage(rows.where(F.col("id").isNotNull() & F.col("label").isNotNull()).mapInArrow(
        mark, f"id long, label {rows.schema['label'].dataType.simpleString()}, digest binary, vector binary, keys array<int>"), "vector-keys")
    members = stage(marked.groupBy("id").agg(F.min(F.struct("label", "digest")).alias("of")).select("id", "of.*"), "vector-members")
    classes = stage(members.groupBy("label", "digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("size")), "vector-classes")
    different = stage(marked.join(classes, ["id", "label", "digest"]).dropDuplicates(["id"]).drop("digest"), "different-vectors")

    held = different.select("id", F.posexplode("keys").alias("table", "key"), "label", F.length("vector").alias("length")).select(
        "id", "table", F.xxhash64("label", "length", "table", "key").alias("bucket"))
    buckets = stage(held.groupBy("bucket").agg(F.count(F.lit(1)).alias("many")).where("many > 1").select(
        "bucket", F.ceil(F.col("many") / TILE).cast("int").alias("parts")), "vector-buckets")
    placed = held.join(buckets, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "id", "table", "part", "bucket", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    order = ["bucket", "one", "two", "table", "label"]
    tiles = placed.join(different, "id").select(*order, "part", "id", "size", "vector", "keys").repartition("bucket", "one", "two") \
        .sortWithinPartitions(*order, "id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            tile = np.stack([held.column(c).to_numpy() for c in order[:3]])
            before = np.flatnonzero((tile != tile[:, -1:]).any(0))
            last = int(before[-1]) + 1 if len(before) else 0
            if last:
                yield compare(held.slice(0, last))
                held = held.slice(last)
        if held:
            yield compare(held)

    def compare(rows: pa.Table) -> pa.RecordBatch:
        column = {c: rows.column(c).to_numpy() for c in [*order, "part", "id", "size"]}
        keys = rows.column("keys").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        vectors = rows.column("vector").combine_chunks()
        lengths, place, units = pc.binary_length(vectors).to_numpy(), np.empty(len(rows), np.int64), {}
        for length in np.unique(lengths):  # a tile's vectors have one length, so they stay together
            at = np.flatnonzero(lengths == length)
            place[at] = np.arange(len(at))
            units[length] = _units(np.frombuffer(b"".join(vectors.take(pa.array(at)).to_pylist()), kind).reshape(len(at), -1))
        cuts = np.flatnonzero(np.any([column[c][1:] != column[c][:-1] for c in order], axis=0)) + 1
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            if b - a > 1:
                unit = units[lengths[a]][place[a]:place[a] + b - a]
                found.append(tile_links(column["id"][a:b], column["size"][a:b], unit, keys[a:b], column["part"][a:b],
                                        (column["one"][a], column["two"][a]), column["table"][a], threshold))
        ids, roots, links = (np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(3))
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (ids, roots, links)], ["id", "root", "links"])

    links = stage(tiles.mapInArrow(link, "id long, root long, links long"), "vector-links")
    parts = stage(connected_components(links, "id", "root"), "vector-components")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.join(counts, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "digest", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    grouped = members.join(stage(found, "vector-class-links"), ["label", "digest"]).select("id", "n_links", "component")
    component = F.coalesce("component", "id")
    return rows.select("id").join(grouped, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each embedding."""
    return embedding_groups(spark.read.parquet(table_path(tables_dir, "embeddings")))
