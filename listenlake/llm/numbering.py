"""Gapless row numbers within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 50_000


def number_rows(rows: DataFrame, group: list[str], order: list[str | Column], name: str = "number",
                rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``rows`` with a number from 0 within each ``group``, without gaps.

    Each group is split into blocks by a hash of ``order``, which should tell rows apart;
    rows are numbered within a block, and the sizes of the blocks before it are added. The
    number of blocks follows the number of rows, so a group that holds most rows takes many
    tasks. ``rows`` is read three times and should be stored or cheap. An empty table stays
    empty.
    """
    blocks = max(1, math.ceil(rows.count() / rows_per_block))
    keyed = rows.withColumn("__block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(*group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy(*group, "__block").agg(F.count(F.lit(1)).alias("__size"))
    starts = sizes.select(*[F.col(g).alias(f"__{g}") for g in group], F.col("__block").alias("__of"),
                          F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    inside = keyed.withColumn(name, F.row_number().over(Window.partitionBy(*group, "__block").orderBy(*order)) - 1)
    same = F.col("__block") == F.col("__of")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"__{g}"))
    return inside.join(starts, same).select(*rows.columns, (F.col(name) + F.col("__start")).alias(name))
