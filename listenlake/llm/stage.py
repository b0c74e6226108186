"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from listenlake.session import fresh_dir


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing ``df`` again, also after an executor is
    lost, and plan with its true size. The folder stays for as long as results that read it.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
