"""Make stored tables keep their keys, required columns and references.

Tables are repaired from parents to children, so that what loses its parent is set aside too.
Every row gets an outcome: ``kept``, or the reason for which it is set aside. Rows of both
kinds are stored together, in a folder for each outcome, and all five tables switch to their
kept rows by one record. Nothing is deleted: rows set aside can be read and loaded again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.operators.keys import spread
from listenlake.plans.versions import new_version
from listenlake.plans.warehouse import Warehouse
from listenlake.schema import FOREIGN_KEYS, LOADED_TABLES, PRIMARY_KEYS, REQUIRED_COLUMNS, TABLES
from listenlake.session import configure_session, fresh_dir

OUTCOMES = ["kept", "null_required", "missing_parent", "repeated_key"]


def sort_out(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of table ``name`` with their ``outcome``, the first of ``OUTCOMES`` after ``kept`` that applies.

    ``parents`` has the kept rows of the tables it refers to. A reference that may be NULL
    becomes NULL if its parent is missing, and the row stays. Of rows with the same key, the
    one stored first is kept; among tracks stored together, that with the smallest name.
    """
    required = [column for table, column in REQUIRED_COLUMNS if table == name]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    orphan = F.lit(False)
    for table, column, parent, key in FOREIGN_KEYS:
        if table == name:
            known = spread(parents[parent].select(F.col(key).alias("_parent")))
            rows = rows.join(known, F.col(column) == F.col("_parent"), "left")
            if column in required:
                rows = rows.withColumn(f"_no_{column}", F.col("_parent").isNull())
                orphan |= F.col(f"_no_{column}")
            else:
                rows = rows.withColumn(column, F.col("_parent"))
            rows = rows.drop("_parent")
    columns = [f.name for f in TABLES[name].fields]
    rows = rows.select(*columns, F.when(missing, "null_required").when(orphan, "missing_parent").alias("_fault"))
    rest = [c for c in columns if c not in (*PRIMARY_KEYS[name], "created_at", "track_name")]
    order = [F.col("created_at").asc_nulls_last(), *(["track_name"] if name == "tracks" else []), *rest]
    # Rows with a fault compete only with each other, each by itself where a key is missing.
    place = F.row_number().over(Window.partitionBy(*PRIMARY_KEYS[name], "_fault").orderBy(*order))
    return rows.withColumn("_place", place).select(*columns, F.coalesce(
        "_fault", F.when(F.col("_place") > 1, "repeated_key"), F.lit("kept")).alias("outcome"))


def _write_by_outcome(rows: DataFrame, path: str) -> None:
    """Store ``rows`` in a folder for each outcome. Tasks keep a file open for each, instead of sorting all rows by outcome."""
    conf, setting = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, len(OUTCOMES))
    try:
        rows.write.partitionBy("outcome").parquet(path)
    finally:
        conf.set(setting, before)


def repair_stored_tables(warehouse: Warehouse) -> DataFrame:
    """Set aside the rows that break a constraint; returns ``table_name, outcome, rows`` (20 rows).

    Readers keep using the old tables until all new ones are complete. A rerun sets nothing aside.
    """
    spark, version, counts, kept = warehouse.spark, new_version(), [], {}
    for name in LOADED_TABLES:
        stored, path = warehouse.read(name), warehouse.sorted_out_path(name, version)
        _write_by_outcome(sort_out(name, stored, kept), path)
        written = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TABLES[name].fields)}, outcome string") \
            .parquet(path)
        kept[name] = written.where(F.col("outcome") == "kept").drop("outcome")
        found = {r["outcome"]: r["count"] for r in written.groupBy("outcome").count().collect()}
        if sum(found.values()) != stored.count():
            raise RuntimeError(f"{name} changed while it was repaired")
        counts += [(name, outcome, found.get(outcome, 0)) for outcome in OUTCOMES]
    warehouse.replace_sorted_out(version, LOADED_TABLES)
    return spark.createDataFrame(counts, "table_name string, outcome string, rows long")


def repair_stored_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the tables of a warehouse that starts from the stored ones."""
    spark = configure_session(spark)
    return repair_stored_tables(Warehouse(spark, fresh_dir(spark, "warehouse"), base_dir=tables_dir))
