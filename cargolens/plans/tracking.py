"""Shipment status changes to validated tracking events and their deliveries.

A change record carries a JSON row image whose values are wrapped in type
tags (``{"FK_OrderNo": {"S": "100339"}, ...}``). Eligible changes (a known
status, a real event time, state ``Not Processed``) are enriched with the
order header, shipper, consignee and the customers entitled to the house
bill, validated, and recorded in a ledger keyed by event id as ``Pending``
(deliverable) or ``Error`` (with every reason listed).

The same functions serve the batch jobs and the streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.feed import SENTINEL_TIME
from cargolens.functions.status import description_of, is_known, stop_of

IMAGE_FIELDS = ["FK_OrderNo", "FK_OrderStatusId", "EventDateTime", "ProcessState", "UUid"]
# Each image field is a one-entry map from type tag ('S', 'N', ...) to its text.
IMAGE_SCHEMA = "struct<" + ", ".join(f"{f}: map<string, string>" for f in IMAGE_FIELDS) + ">"
CHANGE_SCHEMA = ("event_id string, seq_nbr bigint, event_name string, arrival_ts timestamp, "
                 "new_image string")

PAYLOAD_FIELDS = [
    "id", "trackingNo", "carrier", "statusCode", "lastUpdateDate", "estimatedDeliveryDate", "identifier",
    "statusDescription", "retailerMoniker", "originCity", "originState", "originZip", "originCountryCode",
    "destCity", "destState", "destZip", "destCountryCode", "eventCity", "eventState", "eventZip",
    "eventCountryCode",
]
LEDGER_COLUMNS = ["id", "order_no", "tracking_no", "customer_ids", "delivery_status", "errors", "payload"]
DEFAULT_RETAILER = "dell"


# --------------------------------------------------------------------------- decoding

def decode_changes(changes: DataFrame) -> DataFrame:
    """Add ``<field>`` (text under tag S, else null) and ``<field>_tag`` columns."""
    img = F.from_json(F.col("new_image"), IMAGE_SCHEMA)
    out = changes.withColumn("_img", img)
    cols = []
    for f in IMAGE_FIELDS:
        m = F.col(f"_img.{f}")
        cols += [F.try_element_at(m, F.lit("S")).alias(f),
                 F.when(F.size(m) > 0, F.map_keys(m)[0]).alias(f"{f}_tag"),
                 F.when(F.size(m) > 0, F.map_values(m)[0]).alias(f"{f}_any")]
    return out.select(*changes.columns, *cols)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``event_id`` (repeated deliveries are identical copies)."""
    return changes.dropDuplicates(["event_id"])


def eligible(decoded: DataFrame) -> Column:
    """Known status, event time not the sentinel, state exactly 'Not Processed'."""
    def s(f):
        return F.coalesce(F.col(f), F.lit(""))
    return (is_known(s("FK_OrderStatusId")) & (s("EventDateTime") != SENTINEL_TIME)
            & (s("ProcessState") == "Not Processed"))


def ledger_id() -> Column:
    """UUid, or the stream record id when UUid is empty."""
    u = F.coalesce(F.col("UUid"), F.lit(""))
    return F.when(u != "", u).otherwise(F.col("event_id"))


def eligible_changes(changes: DataFrame) -> DataFrame:
    """Eligible changes, one per ledger id: the one with the highest ``seq_nbr``."""
    d = decode_changes(changes)
    d = d.where(eligible(d)).withColumn("_lid", ledger_id())
    keep = [F.col(c) for c in ("event_id", "seq_nbr", "arrival_ts")] + [
        F.coalesce(F.col(f), F.lit("")).alias(f) for f in IMAGE_FIELDS]
    return (d.groupBy("_lid").agg(F.max_by(F.struct(*keep), F.col("seq_nbr")).alias("_c"))
            .select(F.col("_lid").alias("id"), "_c.*"))


# --------------------------------------------------------------------------- lookups

def _first_party(df: DataFrame, prefix: str) -> DataFrame:
    """The order's party row with the smallest name, city, state, zip (nulls last)."""
    names = [f"{prefix}_name", f"{prefix}_city", f"{prefix}_state", f"{prefix}_zip", f"{prefix}_country"]
    key = F.struct(*[x for c in names[:4] for x in (F.col(c).isNull(), F.col(c))])
    return (df.groupBy(F.col("order_no").cast("string").alias(f"_{prefix}_order"))
            .agg(F.min_by(F.struct(*names), key).alias(f"_{prefix}")))


def entitled_customers(entitlements: DataFrame) -> DataFrame:
    """Per house bill: the sorted, comma-joined customer ids (repeats kept)."""
    return (entitlements.groupBy(F.col("house_bill").alias("_ent_hb"))
            .agg(F.array_join(F.array_sort(F.collect_list("customer_id")), ",").alias("_ent_ids")))


def enrich(events: DataFrame, headers: DataFrame, shippers: DataFrame, consignees: DataFrame,
           entitlements: DataFrame) -> DataFrame:
    """Attach header, shipper, consignee and entitlements to eligible changes."""
    hdr = headers.select(F.col("order_no").cast("string").alias("_hdr_order"),
                         F.col("house_bill").alias("_hb"), F.col("eta_datetime").alias("_eta"))
    ship = _first_party(shippers.select("order_no", *[F.col(f"ship_{c}").alias(f"s_{c}") for c in
                                                     ("name", "city", "state", "zip", "country")]), "s")
    con = _first_party(consignees.select("order_no", *[F.col(f"con_{c}").alias(f"c_{c}") for c in
                                                      ("name", "city", "state", "zip", "country")]), "c")
    out = (events
           .join(hdr, F.col("FK_OrderNo") == F.col("_hdr_order"), "left")
           .join(ship, F.col("FK_OrderNo") == F.col("_s_order"), "left")
           .join(con, F.col("FK_OrderNo") == F.col("_c_order"), "left")
           .join(entitled_customers(entitlements), F.col("_hb") == F.col("_ent_hb"), "left"))
    return out


# --------------------------------------------------------------------------- validation

def payload_columns(retailer: str) -> list[Column]:
    """The 21 tracking fields, missing values as ''."""
    def e(c):
        return F.coalesce(c, F.lit(""))
    stop = stop_of(F.col("FK_OrderStatusId"))
    origin = [F.col("_s.s_city"), F.col("_s.s_state"), F.col("_s.s_zip"), F.col("_s.s_country")]
    dest = [F.col("_c.c_city"), F.col("_c.c_state"), F.col("_c.c_zip"), F.col("_c.c_country")]
    values = [
        F.col("id"), F.col("_hb"), F.col("_s.s_name"), F.col("FK_OrderStatusId"), F.col("EventDateTime"),
        F.when(F.col("_eta") == SENTINEL_TIME, F.lit("NA")).otherwise(F.col("_eta")),
        F.lit("NA"), description_of(F.col("FK_OrderStatusId")), F.lit(retailer),
        *origin, *dest,
        *[F.when(stop == 1, o).otherwise(d) for o, d in zip(origin, dest)],
    ]
    return [e(v).alias(n) for v, n in zip(values, PAYLOAD_FIELDS)]


def validate(enriched: DataFrame, retailer: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ledger rows: Pending when every source exists and all fields are non-empty.

    ``keep`` names extra input columns to pass through (e.g. ``seq_nbr``).
    """
    if not retailer:
        raise ValueError("retailer must be a non-empty name")
    with_payload = enriched.withColumn("_p", F.struct(*payload_columns(retailer)))
    missing = [
        F.when(F.col("_hdr_order").isNull(), F.lit("header")),
        F.when(F.col("_s_order").isNull(), F.lit("shipper")),
        F.when(F.col("_c_order").isNull(), F.lit("consignee")),
        F.when(F.col("_ent_hb").isNull(), F.lit("entitlement")),
    ]
    empty = [F.when(F.col(f"_p.{f}") == "", F.lit(f)) for f in PAYLOAD_FIELDS]
    errors = F.array_sort(F.array_compact(F.array(*missing, *empty)))
    return with_payload.select(
        F.col("id"),
        F.col("FK_OrderNo").alias("order_no"),
        F.col("_p.trackingNo").alias("tracking_no"),
        F.coalesce(F.col("_ent_ids"), F.lit("")).alias("customer_ids"),
        F.when(F.size(errors) == 0, F.lit("Pending")).otherwise(F.lit("Error")).alias("delivery_status"),
        errors.alias("errors"),
        F.to_json(F.col("_p")).alias("payload"),
        *[F.col(c) for c in keep],
    )


def tracking_events(changes: DataFrame, headers: DataFrame, shippers: DataFrame, consignees: DataFrame,
                    entitlements: DataFrame, retailer: str = DEFAULT_RETAILER) -> DataFrame:
    """Pending or Error ledger rows, one per ledger id, for eligible changes."""
    ev = eligible_changes(changes)
    return validate(enrich(ev, headers, shippers, consignees, entitlements), retailer)


def ledger_timestamp(ts: Column) -> Column:
    """Chicago wall-clock time as 'yyyy:MM:dd HH:mm:ss' (colons in the date too)."""
    return F.date_format(F.from_utc_timestamp(ts, "America/Chicago"), "yyyy:MM:dd HH:mm:ss")


def error_rows(ledger: DataFrame) -> DataFrame:
    """Error ledger rows with one reason per row, for the error table."""
    return (ledger.where(F.col("delivery_status") == "Error")
            .select("id", "order_no", F.explode("errors").alias("reason")))


# --------------------------------------------------------------------------- ledger storage

def write_ledger(ledger: DataFrame, path: str, processing_time: Column, version: Column) -> None:
    """Append ledger versions; a later version of an id replaces the earlier one on read."""
    (ledger.withColumn("inserted_at", ledger_timestamp(processing_time))
     .withColumn("_version", version)
     .write.mode("append").parquet(path))


def read_ledger(spark, path: str) -> DataFrame:
    """The latest version of every ledger id."""
    df = spark.read.parquet(path)
    keep = [c for c in df.columns if c not in ("id", "_version")]
    return (df.groupBy("id").agg(F.max_by(F.struct(*keep), F.col("_version")).alias("_r"))
            .select("id", "_r.*"))


# --------------------------------------------------------------------------- deliveries

def ledger_fan_out(ledger: DataFrame) -> DataFrame:
    """Pending rows, one per distinct trimmed non-empty customer."""
    parts = F.filter(F.transform(F.split(F.col("customer_ids"), ","), lambda x: F.trim(x)), lambda x: x != "")
    return (ledger.where(F.col("delivery_status") == "Pending")
            .select("id", F.explode(F.array_distinct(parts)).alias("customer_id"), "payload"))


def tracking_deliveries_from_ledger(ledger: DataFrame, event_types: DataFrame, subs: DataFrame,
                                    event_type: str = "ShipmentAndMilestone") -> DataFrame:
    """One outbox message per Pending ledger row and full-payload subscriber."""
    topic = event_types.where(F.col("event_type") == event_type).select(
        F.col("event_type").alias("_et"), F.col("full_topic_ref").alias("topic_ref"))
    full_subs = (subs.where((F.col("event_type") == event_type) & (F.col("preference") == "fullPayload"))
                 .groupBy(F.col("customer_id").alias("_sub_customer"), F.col("event_type").alias("_sub_et"))
                 .agg(F.min("endpoint").alias("endpoint")))
    fan = ledger_fan_out(ledger)
    return (fan.join(full_subs, F.col("customer_id") == F.col("_sub_customer"), "inner")
            .join(topic, F.col("_sub_et") == F.col("_et"), "inner")
            .select("id", "customer_id", "topic_ref", "endpoint", F.col("payload").alias("body")))


def tracking_deliveries(changes: DataFrame, headers: DataFrame, shippers: DataFrame, consignees: DataFrame,
                        entitlements: DataFrame, event_types: DataFrame, subs: DataFrame,
                        retailer: str = DEFAULT_RETAILER) -> DataFrame:
    ledger = tracking_events(changes, headers, shippers, consignees, entitlements, retailer)
    return tracking_deliveries_from_ledger(ledger, event_types, subs)


# --------------------------------------------------------------------------- reports

def state_changes(changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """The processing-state log: one appended row per state a change record takes.

    Every record starts in its source state (step 0). An eligible record is
    claimed as ``Pending`` (step 1) and, once its ledger row is Pending, set
    to ``Processed`` (step 2); a record whose ledger row is an Error stays at
    its claim.
    """
    d = decode_changes(distinct_changes(changes))
    d = d.withColumn("_eligible", eligible(d)).withColumn("_lid", F.when(F.col("_eligible"), ledger_id()))
    # Records without a ledger row get keys of their own, which match nothing and spread over all partitions.
    d = d.withColumn("_key", F.coalesce("_lid", F.concat(F.lit("\0"), "event_id")))
    d = d.join(ledger.select(F.col("id").alias("_key"), F.col("delivery_status").alias("_ls")), "_key", "left")
    events = F.array(
        F.struct(F.lit(0).alias("step"), F.col("ProcessState").alias("state")),
        F.when(F.col("_eligible"), F.struct(F.lit(1).alias("step"), F.lit("Pending").alias("state"))),
        F.when(F.col("_eligible") & (F.col("_ls") == "Pending"),
               F.struct(F.lit(2).alias("step"), F.lit("Processed").alias("state"))))
    return d.select("event_id", F.col("ProcessState").alias("source_state"), F.col("_lid").alias("ledger_id"),
                    F.explode(F.array_compact(events)).alias("_e")).select(
        "event_id", "source_state", "ledger_id", "_e.step", "_e.state")


def latest_states(log: DataFrame) -> DataFrame:
    """The latest state of every record in a processing-state log."""
    return log.groupBy("event_id").agg(
        F.max_by(F.struct("source_state", "state", "ledger_id"), F.col("step")).alias("_r")).select(
        "event_id", F.col("_r.source_state").alias("source_state"), F.col("_r.state").alias("final_state"),
        F.col("_r.ledger_id").alias("ledger_id"))


def process_state_log(changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Final processing state of every change record, served from the state log.

    Eligible records end ``Processed`` when their ledger id is Pending and stay
    ``Pending`` when it is an Error; other records keep their source state.
    """
    return latest_states(state_changes(changes, ledger))


def tracking_error_breakdown(ledger: DataFrame) -> DataFrame:
    """Error rows per reason, orders affected, and share of all ledger rows."""
    total = ledger.agg(F.count(F.lit(1)))
    per = (error_rows(ledger).groupBy("reason")
           .agg(F.count_distinct("id").alias("error_rows"), F.count_distinct("order_no").alias("orders")))
    return per.withColumn("share", F.col("error_rows") / total.scalar())
