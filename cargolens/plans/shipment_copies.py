"""Copies of the shipment data that live outside the feed: the current table, and what customers build from messages."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.feed import KIND_COLUMNS
from cargolens.plans import messages as M
from cargolens.plans.feed_reports import file_path_parts, kind_filter

SHIPMENT = KIND_COLUMNS["shipment-info"]
#: What the table of current shipments holds of each one; ``record_type`` is always NEW there.
CURRENT_COLUMNS = ["file_nbr", *[c for c in SHIPMENT if c not in ("file_nbr", "record_type")], "file_path", "line_no", "inserted_by"]


def file_places(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Each feed file with ``place``, a value that sorts files by name stamp, then arrival, then path (missing ones first)."""
    files = file_path_parts(feed.select("file_path").distinct()).select("file_path", "stamp")
    arrivals = registry.select("file_path", "arrival_no")
    return files.join(arrivals, "file_path", "left").select(
        "file_path", F.struct("stamp", "arrival_no", "file_path").alias("place"))


# --------------------------------------------------------------------------- current shipments

def apply_shipment_files(table: DataFrame, feed: DataFrame, places: DataFrame) -> DataFrame:
    """The table of current shipments after the shipment files of ``places``, taken in order.

    A file replaces a shipment by its last NEW row there, and removes one that has only OLD rows. All files count at
    once: a shipment's last file decides its row, and its first file since the last removal is the one that inserted it.
    """
    rows = kind_filter(feed, ["shipment-info"]).where(F.col("file_nbr").isNotNull() & F.col("record_type").isin("OLD", "NEW"))
    values = F.struct("line_no", *[c for c in CURRENT_COLUMNS if c not in ("file_nbr", "line_no", "inserted_by")])
    per_file = (rows.groupBy("file_nbr", "file_path").agg(F.max(F.when(F.col("record_type") == "NEW", values)).alias("row"))
                .join(places, "file_path"))
    kept = table.select("file_nbr", values.alias("row"), F.lit(None).cast(places.schema["place"].dataType).alias("place"), "inserted_by")
    steps = per_file.select("file_nbr", "row", "place", F.col("file_path").alias("inserted_by")).unionByName(kept)
    # The stored row comes before every file.
    steps = steps.withColumn("at", F.struct(F.col("place").isNotNull(), "place")).drop("place")
    ends = steps.groupBy("file_nbr").agg(F.max(F.when(F.col("row").isNull(), F.col("at"))).alias("removed"))
    since = steps.join(ends, "file_nbr").where(F.col("removed").isNull() | (F.col("at") > F.col("removed")))
    out = since.groupBy("file_nbr").agg(F.max_by("row", "at").alias("row"), F.min_by("inserted_by", "at").alias("inserted_by"))
    return out.select("file_nbr", "row.*", "inserted_by").select(CURRENT_COLUMNS)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def update_current_shipments(feed: DataFrame, registry: DataFrame, folder: str) -> DataFrame:
    """Bring the table of current shipments in ``folder`` up to date with the feed and return it.

    Only files that no earlier run applied are read. Each run writes a new version of the table and then lists its files
    under ``applied``; a run that stops before that leaves the former version in force. A file that turns up after later
    ones were applied comes after them.
    """
    spark = feed.sparkSession
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in CURRENT_COLUMNS)
    applied = _stored(spark, f"{folder}/applied", "file_path string, run long, version string")
    last = applied.agg(F.max(F.struct("run", "version")).alias("r")).select("r.*").first()
    table = _stored(spark, f"{folder}/{last.version}", schema) if last.version else spark.createDataFrame([], schema)
    files = kind_filter(feed, ["shipment-info"]).join(applied, "file_path", "left_anti")
    places = file_places(files, registry)
    version = f"shipments-{uuid.uuid4().hex}"
    apply_shipment_files(table, files, places).write.parquet(f"{folder}/{version}")
    done = places.select("file_path", F.lit((last.run or 0) + 1).cast("long").alias("run"), F.lit(version).alias("version"))
    done.write.mode("append").parquet(f"{folder}/applied")
    return spark.read.schema(schema).parquet(f"{folder}/{version}")


# --------------------------------------------------------------------------- copies kept by customers

def change_copy_drift(feed: DataFrame, customers: DataFrame, subs: DataFrame, registry: DataFrame) -> DataFrame:
    """Fields that a customer's copy of a shipment gets wrong after its first FULL message and all DIFF messages.

    A DIFF comes with a FULL message of the same file, so none is older than the copy. Each field of the copy is that
    of the last DIFF that lists it, so one aggregate replays them all.
    """
    rows = M.annotate_steps(M.accepted_rows(feed, customers, "shipment-info"), "shipment-info")
    rows = M.subscribed(rows.withColumn("_kind", F.lit("shipment-info")), subs).join(file_places(feed, registry), "file_path")
    rows = rows.withColumn("at", F.struct("place", "_ts", "_pos"))
    sent = F.col("_last") & F.col("_old").isNotNull()
    fields = sorted(c for c in SHIPMENT if c not in ("id", "record_type", "file_nbr"))

    def listed(field: str) -> Column:
        changed = sent & ~F.col(f"_newer.{field}").eqNullSafe(F.col(f"_older.{field}"))
        return F.max_by(F.col(f"_newer.{field}"), F.when(changed, F.col("at"))).alias(f"_{field}")

    copies = rows.groupBy("customer_id", "file_nbr").agg(
        F.count_if(sent).alias("change_messages"), F.min_by("_newer", "at").alias("first"), F.max_by("_newer", "at").alias("last"),
        *[listed(f) for f in fields])
    wrong = [F.when(~F.coalesce(f"_{f}", f"first.{f}").eqNullSafe(F.col(f"last.{f}")), F.lit(f)) for f in fields]
    return copies.select("customer_id", "file_nbr", "change_messages", F.array_compact(F.array(*wrong)).alias("wrong_fields"))
