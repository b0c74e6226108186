"""Session settings the jobs rely on, and the shared scratch folder for written results."""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC wall clock for date arithmetic, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting), and last-wins repeated keys
# when raw JSON is parsed into VARIANT, as standard JSON readers do.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, which becomes
    its context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            # The setting named a shared folder but the context has none yet, which
            # DataFrame.checkpoint needs.
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="listenlake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession, purpose: str, tables_dir: str) -> str:
    """The folder under the scratch root for what a job keeps of the tables in ``tables_dir``, the same in every run."""
    return f"{scratch_root(spark)}/{purpose}-{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder under the scratch root and read back.

    Later steps read the files instead of computing ``df`` again, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
