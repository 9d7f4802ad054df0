"""Reading and writing the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``, with the files it has now."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the new table ``<base_dir>/<name>.parquet`` and return it as read from there."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
