"""Mix sources to target weights by entropy balancing.

Each source has a target number of words. Document rates stay as close to 1 as the target
allows, in relative entropy: the solution is an exponential tilt, ``min(cap, exp(tilt *
size))``, with one tilt for each source. Newton's method finds the tilts, on the convex
dual, over counts of documents by source and size. The rates are then rounded into whole
copies. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.llm.numbering import number_rows
from listenlake.llm.stage import stage
from listenlake.sources.tables import table_path

WEIGHTS = [5.0, 2.0, 1.0]
WORD = r"[^\x20\x09-\x0D]+"
_STEPS, _MAX_STEPS = 4, 120
_UNIT = 1 << 20  # rates are rounded to this fraction, so that sums are exact


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float] = WEIGHTS, cap: float = 3.0) -> DataFrame:
    """``sizes`` (source, source_size) with ``source_no`` and ``target``.

    Sources in code-point order, null last, take the weights in turn and share the total
    size by them. A target stops at ``cap`` times the source's size, and the others share
    the rest by weight. One row for each source is sorted in one task.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    full = sizes.withColumn("source_no", F.row_number().over(order) - 1).withColumn("__weight", weight) \
        .withColumn("__most", F.col("source_size") * F.lit(float(cap)))
    # If a source and all that reach their limit later share what is left, this is the
    # level of a weight of 1. The true level is the highest of these.
    later = Window.orderBy(F.col("__most") / F.col("__weight"), "source_no")
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum("__most").over(later.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("__weight").over(later.rowsBetween(0, Window.unboundedFollowing))
    return full.withColumn("__level", level).withColumn("__level", F.max("__level").over(Window.partitionBy())).select(
        *sizes.columns, "source_no", F.least("__most", F.col("__level") * F.col("__weight")).alias("target"))


def _newton_step(classes: DataFrame, state: DataFrame, cap: float) -> DataFrame:
    """One safeguarded Newton step of every source's dual at once."""
    x = F.col("size") / F.col("scale")
    rate = F.least(F.lit(cap), F.exp(F.least(F.col("tilt") * x, F.lit(50.0))))
    words = F.col("docs") * F.col("size")
    slope = F.when(rate < cap, words * x * rate).otherwise(0.0)
    own = [c for c in state.columns if c != "source_no"]
    sums = classes.join(state, "source_no").groupBy("source_no").agg(
        F.sum(words * rate).alias("__words"), F.sum(slope).alias("__slope"), *[F.first(c).alias(c) for c in own])
    gap = F.col("__words") - F.col("target")
    low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
    high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
    to = F.col("tilt") - gap / F.col("__slope")
    inside = (F.col("__slope") > 0) & (to > low) & (to < high)
    done = F.abs(gap) <= F.col("target") * 1e-9
    moved = {"low": low, "high": high, "gap": F.abs(gap) / F.greatest("target", F.lit(1.0)),
             "tilt": F.when(done, F.col("tilt")).when(inside, to).otherwise((low + high) / 2)}
    return sums.select("source_no", *[moved.get(c, F.col(c)).alias(c) for c in own])


def tilt_sources(classes: DataFrame, targets: DataFrame, cap: float = 3.0) -> DataFrame:
    """(source_no, tilt, scale): the rate of a document is ``min(cap, exp(tilt * size / scale))``.

    ``classes`` has the number of ``docs`` by source_no and size. The tilt is null where the
    target is ``cap`` times the source or the source has no words: then every rate is ``cap``.
    """
    free = (F.col("target") < F.col("source_size") * (cap * (1 - 1e-9))) & (F.col("source_size") > 0)
    shape = classes.where("size > 0").groupBy("source_no").agg(
        (F.sum(F.col("docs") * F.col("size")) / F.sum("docs")).alias("scale"), F.min("size").alias("least"))
    # With all documents as short as the shortest, this tilt would be exact; the true one lies between it and 0.
    bound = F.log(F.col("target") / F.col("source_size")) * F.col("scale") / F.col("least")
    state = stage(targets.where(free).join(shape, "source_no").select(
        "source_no", "target", "scale", F.lit(0.0).alias("tilt"), F.least(bound * 1.01, F.lit(0.0)).alias("low"),
        F.greatest(bound * 1.01, F.lit(0.0)).alias("high"), F.lit(1.0).alias("gap")), "tilts")
    for _ in range(_MAX_STEPS // _STEPS):
        state = stage(reduce(lambda s, _: _newton_step(classes, s, cap), range(_STEPS), state), "tilts")
        if (state.agg(F.max("gap")).first()[0] or 0.0) < 1e-7:
            return state.select("source_no", "tilt", "scale")
    raise RuntimeError("the source tilts did not settle")


def _copies_of_classes(classes: DataFrame, tilts: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """(source_no, size, docs, copies): whole copies for all documents of one source and size.

    Rates add up along the sizes and each class takes the whole copies that the sum passes,
    which leaves a source at most its longest document off the target. That rest is then
    given to, or taken from, the fullest class of each power of two, longest first.
    """
    rate = F.coalesce(F.least(F.lit(float(cap)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(50.0)))),
                      F.lit(float(cap)))
    mass = F.col("docs") * F.round(rate * _UNIT).cast("long")
    upto = F.sum("__mass").over(Window.partitionBy("source_no").orderBy("size"))
    whole = lambda x: F.shiftright(x + _UNIT // 2, 20)
    first = stage(classes.join(tilts, "source_no", "left").withColumn("__mass", mass).withColumn("__upto", upto).select(
        "source_no", "size", "docs", (whole(F.col("__upto")) - whole(F.col("__upto") - F.col("__mass"))).alias("copies")),
        "copies")
    band = F.floor(F.log2("size"))
    chosen = first.where("size > 0").groupBy("source_no", band.alias("band")).agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"),
        F.max_by(F.struct("size", "docs", "copies"), F.struct("docs", "size")).alias("of"))
    bands = chosen.groupBy("source_no").agg(F.sum("taken").alias("taken"), F.sort_array(F.collect_list("of"), False).alias("of"))
    start = F.struct((F.col("target") - F.col("taken")).alias("left"),
                     F.array().cast("array<struct<size:bigint,more:bigint>>").alias("given"))

    def give(state: Column, of: Column) -> Column:
        more = F.greatest(-of["copies"], F.least(of["docs"] * cap - of["copies"],
                                                 F.round(state["left"] / of["size"]).cast("long")))
        return F.struct((state["left"] - more * of["size"]).alias("left"),
                        F.array_append(state["given"], F.struct(of["size"].alias("size"), more.alias("more"))).alias("given"))

    given = bands.join(targets, "source_no").select("source_no", F.inline(F.aggregate("of", start, give)["given"]))
    return first.join(given, ["source_no", "size"], "left").select(
        "source_no", "size", "docs", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: list[float] = WEIGHTS, cap: int = 3) -> DataFrame:
    """(id, size, source_size, target, copies) of every document.

    ``copies`` is how often the mix takes the document, from 0 to ``cap``. The words that a
    source gives come to its target but for a rest of about its shortest documents. Documents
    of one source and size get equal copies, or one more for some, spread by id. A null
    source is a source of its own; null texts have no words and take no part in the
    balance. The result depends only on ids, sources and sizes.
    """
    sized = stage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size")), "sizes")
    counts = stage(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "size-counts")
    targets = stage(source_targets(counts.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size")),
                                   weights, cap), "targets")
    known = targets.select(F.col("source").alias("__source"), "source_no")
    classes = stage(counts.join(known, F.col("source").eqNullSafe(F.col("__source"))).select("source_no", "size", "docs"),
                    "size-classes")
    taken = stage(_copies_of_classes(classes, tilt_sources(classes, targets, cap), targets, cap)
                  .join(targets, "source_no"), "class-copies").withColumnsRenamed({"source": "__source", "size": "__size"})
    same = F.col("source").eqNullSafe(F.col("__source")) & (F.col("size") == F.col("__size"))
    passed = lambda k: F.floor(k * F.col("copies") / F.col("docs"))
    return number_rows(sized, ["source", "size"], ["id"]).join(taken, same).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (passed(F.col("number") + 1) - passed(F.col("number"))).cast("long").alias("copies"))


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                     weights: list[float] = WEIGHTS, cap: int = 3) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, from not at all to ``cap`` times.

    Documents without words do not count towards any target and stay as they are. Rows that
    share an id, or have none, are taken alike, as often as the fullest of them.
    """
    mixed = mix_sources(docs, id_col, text_col, source_col, weights, cap)
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("copies"))
    taken = stage(mixed.groupBy(F.col(id_col).alias("__id")).agg(F.max(copies).cast("int").alias("__copies")), "mix")
    # Merged by id at every size, so that a small corpus shows what a large one costs.
    repeated = docs.join(taken.hint("merge"), F.col(f"`{id_col}`").eqNullSafe(F.col("__id"))).withColumn(
        "__copy", F.explode(F.array_repeat(F.lit(0), F.col("__copies"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of sources takes."""
    mixed = mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
