"""Streaming pipelines for feed files, status changes and ledger deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargolens.functions.feed import feed_kind
from cargolens.plans import messages as M
from cargolens.plans import tracking as T
from cargolens.sources.delimited import FEED_SCHEMA

LEDGER_SCHEMA = ("id string, order_no string, tracking_no string, customer_ids string, delivery_status string, "
                 "errors array<string>, payload string, seq_nbr bigint, inserted_at string, "
                 "_version struct<seq_nbr: bigint, batch: bigint>")


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def _run(writer, trigger: str) -> StreamingQuery:
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


# --------------------------------------------------------------------------- feed files

def start_feed_stream(spark: SparkSession, source_dir: str, lookups: Callable[[], tuple[DataFrame, DataFrame,
                                                                                         DataFrame]],
                      outbox_dir: str, checkpoint: str, trigger: str = "availableNow",
                      stage: str = "prod", max_bytes_per_trigger: int = 1 << 30) -> StreamingQuery:
    """Turn feed files into messages as they arrive, each file once and on its own.

    A micro-batch takes all files that wait, up to ``max_bytes_per_trigger``.
    Rows are only ever compared within their file, so files that share a
    micro-batch do not mix. ``lookups`` returns ``(x12, customers,
    subscriptions)`` and is called for every micro-batch, so each file meets
    the current dimensions.
    """
    stream = (spark.readStream.schema(FEED_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger)
              .option("recursiveFileLookup", "true").parquet(source_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        x12, customers, subs = lookups()
        # The kinds present in this micro-batch (at most the three feed kinds);
        # only their plans are built, so a file is read for its own kind only.
        kinds = [r[0] for r in batch.select(feed_kind(F.col("file_path"), stage).alias("k"))
                 .where(F.col("k").isNotNull()).distinct().collect()]
        parts = [M.kind_messages(batch, customers, subs, k, x12 if k == "shipment-milestone" else None, stage,
                                 keep_order=True) for k in sorted(kinds)]
        if not parts:
            return
        msgs = parts[0]
        for p in parts[1:]:
            msgs = msgs.unionByName(p)
        msgs.write.mode("overwrite").parquet(_batch_path(outbox_dir, batch_id))

    return _run(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger)


def read_stream_outbox(spark: SparkSession, outbox_dir: str) -> DataFrame:
    """Messages written by the feed stream."""
    schema = ("file_path string, message_kind string, id string, file_nbr string, customer_id string, "
              "body string, signature string, _order bigint, _changed int")
    return (spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(outbox_dir)
            .select(*M.MESSAGE_COLUMNS))


# --------------------------------------------------------------------------- status changes

def start_tracking_stream(spark: SparkSession, source_dir: str,
                          lookups: Callable[[], tuple[DataFrame, DataFrame, DataFrame, DataFrame]],
                          ledger_dir: str, checkpoint: str, retailer: str = T.DEFAULT_RETAILER,
                          trigger: str = "availableNow", max_files_per_trigger: int = 1,
                          processing_time: Callable[[], object] | None = None) -> StreamingQuery:
    """Enrich change records into ledger versions as they arrive.

    Each version carries ``(seq_nbr, batch id)``; reading the ledger keeps the
    version with the highest sequence number per id, so repeated deliveries
    and restarts leave exactly one row per id. Late changes are processed
    like any other (there is no watermark to drop them).
    """
    stream = (spark.readStream.schema(T.CHANGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").parquet(source_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        headers, shippers, consignees, entitlements = lookups()
        events = T.eligible_changes(batch)
        ledger = T.validate(T.enrich(events, headers, shippers, consignees, entitlements), retailer,
                            keep=("seq_nbr",))
        now = F.lit(processing_time()) if processing_time else F.current_timestamp()
        (ledger.withColumn("inserted_at", T.ledger_timestamp(now.cast("timestamp")))
         .withColumn("_version", F.struct(F.col("seq_nbr"), F.lit(batch_id).cast("bigint").alias("batch")))
         .write.mode("overwrite").parquet(_batch_path(ledger_dir, batch_id)))

    return _run(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger)


def latest_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger as its latest version per id."""
    df = spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(ledger_dir)
    keep = [c for c in df.columns if c not in ("id", "_version")]
    return (df.groupBy("id").agg(F.max_by(F.struct(*keep), F.col("_version")).alias("_r"),
                                 F.max("_version").alias("_version"))
            .select("id", "_r.*", "_version"))


# --------------------------------------------------------------------------- deliveries

def always_published(messages: DataFrame) -> DataFrame:
    """Publisher that acknowledges every message (all succeed)."""
    return messages.withColumn("published", F.lit(True))


def all_accepted(claimed: DataFrame) -> DataFrame:
    """The broker's answer for claimed messages when publishing always succeeds."""
    return claimed.select("message_id")


def _recorded(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` if a finished write left one there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def start_delivery_stream(spark: SparkSession, ledger_dir: str, lookups: Callable[[], tuple[DataFrame, DataFrame]],
                          outbox_dir: str, status_dir: str, checkpoint: str, trigger: str = "availableNow",
                          publisher: Callable[[DataFrame], DataFrame] = always_published,
                          accepted: Callable[[DataFrame], DataFrame] = all_accepted,
                          max_attempts: int = 3) -> StreamingQuery:
    """Follow the ledger and mark Pending rows Delivered once all their customers are published.

    Every Pending row is published once per distinct customer of its list on
    the full topic of ``ShipmentAndMilestone`` (the topic filters by the
    ``customer_id`` attribute). ``publisher`` returns the messages with a
    ``published`` flag. Messages that fail are retried, up to
    ``max_attempts`` tries in all. A row whose customers are still not all
    published after the last attempt is dead-lettered.

    Before an attempt sends anything, its messages are written as claims, and
    a receipt for each is written after it. A run that finds claims without
    receipts was stopped in between: it asks ``accepted`` which of the claimed
    messages the broker has (their ``message_id``) and sends only the others,
    so no message goes out twice. Spark may repeat a failed task within an
    attempt; brokers that drop a repeated ``message_id`` are safe from that too.
    """
    stream = (spark.readStream.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(ledger_dir))

    def sent_once(messages: DataFrame, folder: str, attempt: int) -> DataFrame:
        receipts = _recorded(spark, f"{folder}/receipts/attempt={attempt}")
        if receipts is not None:
            return receipts
        claims, known = _recorded(spark, f"{folder}/claims/attempt={attempt}"), None
        if claims is None:
            messages.write.mode("overwrite").parquet(f"{folder}/claims/attempt={attempt}")
            claims = todo = spark.read.parquet(f"{folder}/claims/attempt={attempt}")
        else:
            known = accepted(claims).select("message_id").distinct()
            todo = claims.join(known, "message_id", "left_anti")
        done = publisher(todo).select(*claims.columns, "published")
        if known is not None:
            done = done.unionByName(claims.join(known, "message_id", "left_semi").withColumn("published", F.lit(True)))
        done.withColumn("attempt", F.lit(attempt)).write.mode("overwrite").parquet(f"{folder}/receipts/attempt={attempt}")
        return spark.read.parquet(f"{folder}/receipts/attempt={attempt}")

    def process(batch: DataFrame, batch_id: int) -> None:
        event_types, _ = lookups()
        rows = (batch.groupBy("id").agg(F.max_by(F.struct(*[c for c in batch.columns if c != "id"]),
                                                 F.col("_version")).alias("r")).select("id", "r.*"))
        topic = event_types.select(F.col("event_type").alias("_et"), F.col("full_topic_ref").alias("topic_ref"))
        message_id = F.sha2(F.concat_ws("\u001f", F.lit(str(batch_id)), "id", "customer_id"), 256)
        pending = (T.ledger_fan_out(rows).withColumn("_et", F.lit("ShipmentAndMilestone")).join(topic, "_et", "left")
                   .select(message_id.alias("message_id"), "id", "customer_id", "topic_ref", F.col("payload").alias("body")))
        attempts = []
        for attempt in range(1, max_attempts + 1):
            done = sent_once(pending, _batch_path(outbox_dir, batch_id), attempt)
            attempts.append(done)
            pending = done.where(~F.col("published")).drop("published", "attempt")
            if pending.isEmpty():
                break
        sent = attempts[0]
        for extra in attempts[1:]:
            sent = sent.unionByName(extra)
        per_id = sent.groupBy("id").agg(F.count_distinct(F.when(F.col("published"), F.col("customer_id"))).alias("_ok"),
                                        F.count_distinct("customer_id").alias("_all"))
        status = (rows.join(per_id, "id", "left").select(
            "id", "_version",
            F.when(F.col("delivery_status") == "Error", F.lit("Error"))
            .when(F.coalesce(F.col("_ok"), F.lit(0)) == F.coalesce(F.col("_all"), F.lit(0)), F.lit("Delivered"))
            .otherwise(F.lit("DeadLetter")).alias("delivery_status"),
            F.coalesce(F.col("_ok"), F.lit(0)).cast("int").alias("customers_published"),
            F.lit(batch_id).cast("bigint").alias("batch")))
        status.write.mode("overwrite").parquet(_batch_path(status_dir, batch_id))

    return _run(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger)


def delivery_status(spark: SparkSession, status_dir: str) -> DataFrame:
    """Latest delivery status per ledger id (Delivered, Error or DeadLetter)."""
    df = spark.read.option("recursiveFileLookup", "true").parquet(status_dir)
    latest = (df.groupBy("id").agg(F.max_by(F.struct("delivery_status", "customers_published"),
                                            F.struct("_version", "batch")).alias("r"))
              .select("id", "r.*"))
    return latest.select("id", "delivery_status", "customers_published")
