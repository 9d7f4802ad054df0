"""Partitioned Parquet storage of the feed with partition pruning on read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.feed import FEED_COLUMNS, feed_kind, file_date

FEED_PARTITIONED_SCHEMA = (", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in FEED_COLUMNS)
                           + ", kind string, file_date date")


def with_partition_columns(feed: DataFrame, stage: str = "prod") -> DataFrame:
    return feed.withColumn("kind", feed_kind(F.col("file_path"), stage)).withColumn(
        "file_date", file_date(F.col("file_path")))


def write_partitioned_feed(feed: DataFrame, path: str, stage: str = "prod", mode: str = "overwrite") -> None:
    """Write the feed as Parquet partitioned by file kind and file date."""
    df = with_partition_columns(feed, stage)
    df.repartition("kind", "file_date").write.mode(mode).partitionBy("kind", "file_date").parquet(path)


def read_partitioned_feed(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Read the partitioned feed; a filter on ``kind``/``file_date`` prunes folders."""
    df = spark.read.schema(FEED_PARTITIONED_SCHEMA).parquet(path)
    return df.where(where) if where is not None else df


def read_orc(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read ORC files (optionally with an explicit schema)."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.orc(path)
