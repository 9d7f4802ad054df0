"""Intermediate tables in the shared folder, so that a lost executor costs a re-read and not a re-run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.session import scratch_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and return it as read from there."""
    path = scratch_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One input table, ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{table}.parquet")
