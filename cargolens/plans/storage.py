"""Round trips through storage formats, lookups with key reduction, and stored SQL scripts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.session import scratch_dir
from cargolens.sources import columnar, delimited, json_records

SCRIPT_DIR = Path(__file__).resolve().parent.parent / "sql_scripts"


def delimited_export(spark: SparkSession, feed: DataFrame, path: str | None = None) -> DataFrame:
    """Write the feed as headed CSV per file and read it back with an explicit schema."""
    target = path or scratch_dir(spark, "delimited-export")
    delimited.write_feed_files(feed, target)
    back = delimited.read_feed_files(spark, target)
    return back.select("file_path", "line_no", "id", "file_nbr", "bill_to_nbr", "record_type", "event_date", "remarks")


def json_records_io(spark: SparkSession, requests: DataFrame, path: str | None = None) -> DataFrame:
    """Write requests as JSON lines, read them back and type the subscription bodies."""
    target = path or scratch_dir(spark, "json-records")
    json_records.write_json_lines(requests.select("request_id", "body"), target)
    back = json_records.read_json_lines(spark, target, "request_id bigint, body string")
    return json_records.parse_request_bodies(back)


def partitioned_feed_write(spark: SparkSession, feed: DataFrame, path: str | None = None,
                           kind: str = "shipment-milestone", month_start: str = "2026-04-01",
                           month_end: str = "2026-04-30") -> DataFrame:
    """Store the feed partitioned by kind and file date; read one kind and month back by pruning."""
    target = path or scratch_dir(spark, "partitioned-feed")
    columnar.write_partitioned_feed(feed, target)
    cond = (F.col("kind") == kind) & F.col("file_date").between(F.lit(month_start).cast("date"),
                                                                F.lit(month_end).cast("date"))
    back = columnar.read_partitioned_feed(spark, target, cond)
    return back.select("file_path", "line_no", "id", "file_nbr", "record_type", "kind", "file_date")


def lookup_reads(feed: DataFrame, customers: DataFrame, x12: DataFrame) -> DataFrame:
    """Lookup rows a feed needs: customers of its bill-to keys and X12 codes of its statuses.

    The key lists are never collected; each lookup is reduced with a semi
    join against the distinct keys of the feed.
    """
    keys = feed.select(F.col("bill_to_nbr").alias("cust_nbr"), "source_system").distinct()
    cust = customers.join(keys, ["cust_nbr", "source_system"], "left_semi")
    statuses = feed.select(F.col("order_status").alias("status_cd")).distinct()
    codes = x12.join(statuses, "status_cd", "left_semi")
    c = cust.select(F.lit("customer_map").alias("lookup"), F.col("cust_nbr").alias("key"),
                    F.col("source_system").alias("qualifier"), F.col("id").alias("value"),
                    F.lit(None).cast("string").alias("description"))
    x = codes.select(F.lit("x12_codes").alias("lookup"), F.col("status_cd").alias("key"),
                     F.lit(None).cast("string").alias("qualifier"), F.col("x12_cd").alias("value"),
                     F.col("x12_event_desc").alias("description"))
    return c.unionByName(x)


def run_sql_script(spark: SparkSession, script: str, views: dict[str, DataFrame]) -> DataFrame:
    """Run a stored SQL script over the given DataFrames, registered under their view names."""
    text = (SCRIPT_DIR / f"{script}.sql").read_text()
    return spark.sql(text, **views)


def sql_script_run(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Run the per-feed diff scripts: each exports the OLD/NEW rows of changed snapshots."""
    out = None
    for script, kind in (("shipment_diff", "shipment-info"), ("invoice_diff", "customer-invoices"),
                         ("milestone_diff", "shipment-milestone")):
        part = run_sql_script(spark, script, {"feed": feed}).withColumn("kind", F.lit(kind))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out
