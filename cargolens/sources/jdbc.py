"""Relational tables over JDBC: parallel reads and fail/replace/append writes.

Reads split on a numeric column into ``num_partitions`` ranges, so a large
table is fetched by many tasks instead of one connection. Filters and
column selections on the returned DataFrame are pushed into the database
query by Spark's JDBC source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def read_sql_table(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                   properties: dict | None = None, partition_column: str | None = None,
                   lower_bound: int | None = None, upper_bound: int | None = None,
                   num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table (or the result of ``query``) over JDBC."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    reader = reader.option("dbtable", table) if table else reader.option("query", query)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_sql_table(df: DataFrame, url: str, table: str, if_exists: str = "fail", properties: dict | None = None,
                    batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Write ``df`` to ``table``; ``if_exists`` is ``fail``, ``replace`` or ``append``."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (out.write.format("jdbc").mode(WRITE_MODES[if_exists]).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
