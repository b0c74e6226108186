"""What each text filter removes, in every order in which the filters could run.

Documents are numbered as they are stored, and the sorted numbers of those that fail a filter
are its posting list. Lists are kept by part and by range of numbers, so no list exceeds a
range however large a part is. For every set of filters that could have run before, unions
and differences of the lists give what a filter still finds (``postings``). Sizes add up over
ranges, and every order of the filters is read off these sums.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import combinations, permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructField

from listenlake.llm.postings import common, difference, union
from listenlake.llm.stage import stage
from listenlake.llm.text import add_text_columns
from listenlake.sources.tables import table_path

RANGE_BITS = 16  # a range holds up to 65,536 documents
_NOT_UPPER = bytes(c for c in range(256) if not 65 <= c <= 90)
_INSIDE_CHARACTER = bytes(range(128, 192))  # UTF-8 bytes after the first one of a character
_MARKUP = re.compile(rb"[#$%&*|]")


def short(text: bytes) -> bool:
    """Fewer than 200 words."""
    return len(text.split()) < 200


def repetitive(text: bytes) -> bool:
    """Fewer different words than half of all."""
    words = text.split()
    return 2 * len(set(words)) < len(words)


def shouting(text: bytes) -> bool:
    """More than three capital letters (A-Z) in a hundred characters."""
    return 100 * len(text.translate(None, _NOT_UPPER)) > 3 * len(text.translate(None, _INSIDE_CHARACTER))


def marked_up(text: bytes) -> bool:
    """Any of # $ % & * |"""
    return _MARKUP.search(text) is not None


# The filters that judge a text by itself, by the letter that stands for them. COPIES are the
# documents whose text a document with a smaller id has too, in any part.
TEXT_FILTERS: dict[str, Callable[[bytes], bool]] = {"A": short, "B": repetitive, "C": shouting, "D": marked_up}
COPIES = "E"


def failures(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
             filters: dict[str, Callable[[bytes], bool]] = TEXT_FILTERS) -> DataFrame:
    """(number, part, good, toxic, and a boolean for each filter) of every document.

    A text is a copy if a smaller id has the same text. The rows with the smallest id of each
    text are found by aggregation and matched by text and id together, so a text that many
    documents share is no hot key. Rows without an id are no copies.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
                       F.col(f"`{text_col}`").alias("text"))
    tests = list(filters.values())
    judged = add_text_columns(rows, "text", [StructField("digest", BinaryType())] + [StructField(f, BooleanType()) for f in filters],
                              lambda: lambda texts, _: [[sha256(t).digest() for t in texts], *([fails(t) for t in texts] for fails in tests)])
    judged = stage(judged.drop("text").withColumn("number", F.monotonically_increasing_id()), "judged-texts")
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flag = lambda c: F.coalesce(F.col(c), F.lit(False)).alias(c)
    return judged.join(first, ["digest", "id"], "left").join(marks, "id", "left").select(
        "number", "part", flag("good"), flag("toxic"), *filters, (F.col("id").isNotNull() & F.col("first").isNull()).alias(COPIES))


def _range_sizes(lists: dict[str, list[int]], good: list[int], toxic: list[int]) -> Iterator[tuple[str, str, int, int, int]]:
    """(filter, filters before it, what it removes, good and toxic ones of that) for every set of filters before."""
    for size in range(len(lists)):
        for before in combinations(lists, size):
            gone = union([lists[f] for f in before])
            for f in lists:
                if f not in before:
                    removed = difference(lists[f], gone)
                    yield f, "".join(before), len(removed), common(removed, good), common(removed, toxic)


def removals(failed: DataFrame, filters: list[str], range_bits: int = RANGE_BITS) -> DataFrame:
    """(part, filter, before, removed, good, toxic, documents): what each filter removes once those in
    ``before`` have run. The row of each part without a filter has the number of its documents."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sizes() -> pa.RecordBatch:
            rows = [(None, None, 0, 0, 0, seen), *((*row, 0) for row in _range_sizes(
                {f: lists[f] for f in filters}, lists["good"], lists["toxic"]))]
            return pa.RecordBatch.from_arrays([pa.array([at[0]] * len(rows), pa.string()), *map(pa.array, zip(*rows))], names)

        at, seen, lists = None, 0, {}
        for batch in batches:
            number, part, block = (batch.column(c).to_pylist() for c in ("number", "part", "block"))
            begins = [i for i in range(len(part)) if not i or (part[i], block[i]) != (part[i - 1], block[i - 1])]
            for lo, hi in zip(begins, begins[1:] + [len(part)]):
                if (part[lo], block[lo]) != at:
                    if at:
                        yield sizes()
                    at, seen, lists = (part[lo], block[lo]), 0, {c: [] for c in flags}
                seen += hi - lo
                for c in flags:
                    lists[c] += [n for n, on in zip(number[lo:hi], batch.column(c).slice(lo, hi - lo).to_pylist()) if on]
        if at:
            yield sizes()

    flags = [*filters, "good", "toxic"]
    names = ["part", "filter", "before", "removed", "good", "toxic", "documents"]
    return failed.withColumn("block", F.shiftright("number", range_bits)).repartition("part", "block").sortWithinPartitions(
        "part", "block", "number").mapInArrow(
        measure, "part string, filter string, before string, removed long, good long, toxic long, documents long") \
        .groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in names[3:]])


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                  range_bits: int = RANGE_BITS) -> DataFrame:
    """What each filter does at each step of every order, by part.

    One row for each part, order and step: documents kept and removed; redundant ones, which
    fail the filter but were removed before; those that fail this filter only; removed ones
    that are labelled good or toxic; and what the filter removes over all orders together.

    Rows without a part form the part ''. Null texts are empty. Repeated rows and ids count each
    time. Labels without a document, or null ones, mark nothing. An empty table gives no rows.
    """
    filters = [*TEXT_FILTERS, COPIES]
    found = stage(removals(failures(docs, labels, part_col, id_col, text_col), filters, range_bits), "removals")
    orders = {}
    for order in map("".join, permutations(filters)):
        orders[order] = [(step, f, "".join(sorted(order[:step - 1]))) for step, f in enumerate(order, 1)]
    # 600 rows, whatever the input.
    steps = docs.sparkSession.createDataFrame([(order, *row) for order, rows in orders.items() for row in rows],
                                              "filter_order string, step int, filter string, before string")
    earlier = F.length("before")
    weight = F.element_at(F.array(*[F.lit(factorial(k) * factorial(len(filters) - 1 - k)) for k in range(len(filters))]), earlier + 1)
    of_filter = found.where(F.col("filter").isNotNull()).groupBy("part", "filter").agg(
        F.sum(F.when(earlier == 0, F.col("removed"))).alias("failing"), F.sum(F.when(earlier == len(filters) - 1, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * weight).alias("shapley"))
    of_part = found.where(F.col("filter").isNull()).select("part", "documents")
    removed = found.where(F.col("filter").isNotNull()).drop("documents")
    rows = removed.join(F.broadcast(steps), ["filter", "before"]).join(of_filter, ["part", "filter"]).join(of_part, "part")
    so_far = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return rows.select("part", "filter_order", "step", (F.col("documents") - so_far).alias("kept"), "removed",
                       (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"),
                       F.col("toxic").alias("toxic_lost"), "shapley")


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction of five filters over ``documents``, by language."""
    return audit_filters(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels")))
