"""Bounded samples of labelled rows, for models that are fitted on the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_by_label(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of every non-null label, the same ones each time.

    Rows are drawn by a hash of the id. Most are dropped before any row moves. The counts
    of the labels, of which a classifier has few, go through the Spark driver.
    """
    rows = rows.where(F.col(label_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(F.col(label_col).cast("string")).count().collect()}
    if not counts:
        return rows.limit(0)
    draw = F.shiftrightunsigned(F.xxhash64(id_col), 12) / float(2**52)
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, (1.3 * per_label + 30) / n)])
    order = Window.partitionBy(label_col).orderBy("__draw", id_col)
    return rows.withColumn("__draw", draw).where(F.col("__draw") < share[F.col(label_col).cast("string")]) \
        .withColumn("__place", F.row_number().over(order)).where(F.col("__place") <= per_label).drop("__draw", "__place")
