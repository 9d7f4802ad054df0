"""Snapshot-diff feed files to signed customer messages.

A feed file holds OLD and NEW rows of one kind (shipments, invoices or
milestones). For every NEW row a FULL message is made; for every shipment
(``file_nbr``) of a file that has both OLD and NEW rows a DIFF message lists
the changed fields. Messages go only to customers subscribed to the kind's
event type and are signed with the subscription's shared secret.

Rules that shape the output:

* only files of the stage (``prod``) whose name part names the kind are read;
* rows with an empty or null ``bill_to_nbr`` and rows whose ``record_type`` is
  not exactly ``OLD`` or ``NEW`` are dropped, then null cells become ``NA``;
* the customer is the smallest ``customer_map.id`` matching
  ``(cust_nbr, source_system)``; unmatched rows are dropped;
* for shipments and invoices, rows sharing an ``id`` within a file and record
  type collapse to the last row's values at the first row's position;
* rows of a shipment are ordered by event time (unparseable first), then
  position. The first NEW row is compared with the latest OLD row and every
  later NEW row with the NEW row before it. Shipments and invoices keep only
  the last step; milestones keep every step as an ordered history;
* a field is reported when its newer value is not null and differs from the
  older one (a field the older row lacks counts as null).

Everything is set-based: one window over ``(file, file_nbr)`` finds each
NEW row's predecessor and the latest OLD row, joins attach the customer and
subscription lookups. No row ever passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.crypto import hmac_pads, hmac_sha256_hex
from cargolens.functions.feed import KIND_COLUMNS, KIND_EVENT_TYPE, VALUE_COLUMNS, feed_kind, parse_event_time

X12_COLUMNS = ["x12_cd", "x12_event_desc"]
MESSAGE_COLUMNS = ["file_path", "message_kind", "id", "file_nbr", "customer_id", "body", "signature"]


# --------------------------------------------------------------------------- lookups

def customer_lookup(customers: DataFrame) -> DataFrame:
    """One customer id per ``(cust_nbr, source_system)``: the smallest."""
    return (customers.where(F.col("cust_nbr").isNotNull() & F.col("source_system").isNotNull())
            .groupBy(F.col("cust_nbr").alias("_cust_nbr"), F.col("source_system").alias("_cust_src"))
            .agg(F.min("id").alias("customer_id")))


def x12_lookup(x12: DataFrame) -> DataFrame:
    """One X12 pair per status code: smallest code (nulls last), then description."""
    key = F.struct(F.col("x12_cd").isNull(), F.col("x12_cd"),
                   F.col("x12_event_desc").isNull(), F.col("x12_event_desc"))
    return (x12.groupBy(F.col("status_cd").alias("_x12_status"))
            .agg(F.min_by(F.struct("x12_cd", "x12_event_desc"), key).alias("_x12")))


def subscriber_secrets(subs: DataFrame, event_type: str) -> DataFrame:
    """Subscribers of ``event_type`` with the HMAC pads of their secret.

    The pads are derived once per subscription, not once per message. Copies
    of a subscription row collapse to one. A subscription without a secret
    (null) cannot sign and receives nothing; an empty secret is a valid key.
    """
    one = (subs.where((F.col("event_type") == event_type) & F.col("shared_secret").isNotNull())
           .groupBy(F.col("customer_id").alias("_sub_customer"))
           .agg(F.min("shared_secret").alias("_secret")))
    khex, ipad, opad = hmac_pads("_secret")
    return one.withColumn("_key_hex", khex).select("_sub_customer", ipad.alias("_ipad"), opad.alias("_opad"))


# --------------------------------------------------------------------------- rows

def kind_rows(feed: DataFrame, kind: str, stage: str = "prod") -> DataFrame:
    """Rows of the files of one kind and stage, with the kind's columns only."""
    return (feed.where(feed_kind(F.col("file_path"), stage) == kind)
            .select("file_path", "line_no", *KIND_COLUMNS[kind]))


def accepted_rows(feed: DataFrame, customers: DataFrame, kind: str, x12: DataFrame | None = None,
                  stage: str = "prod") -> DataFrame:
    """Filtered, null-filled rows of one kind with their customer (and X12 pair).

    Output columns: ``file_path``, ``_pos`` (position in the file), the kind's
    columns, the X12 pair for milestones, ``customer_id``, and ``_ts`` (the
    parsed event time used for ordering).
    """
    cols = KIND_COLUMNS[kind]
    rows = kind_rows(feed, kind, stage).where(F.length("bill_to_nbr") > 0)
    if kind == "shipment-milestone":
        rows = rows.where(~F.col("source_system").eqNullSafe("EE"))
    rows = rows.where(F.col("record_type").isin("OLD", "NEW")).fillna("NA", subset=cols)
    if kind == "shipment-milestone" and x12 is not None:
        rows = rows.join(x12_lookup(x12), F.col("order_status") == F.col("_x12_status"), "left")
        rows = rows.select(*[c for c in rows.columns if c not in ("_x12", "_x12_status")],
                           F.col("_x12_status").isNotNull().alias("_x12_matched"),
                           F.col("_x12.x12_cd").alias("x12_cd"), F.col("_x12.x12_event_desc").alias("x12_event_desc"))
    cust = customer_lookup(customers)
    rows = (rows.join(cust, (F.col("bill_to_nbr") == F.col("_cust_nbr"))
                      & (F.col("source_system") == F.col("_cust_src")), "inner")
            .drop("_cust_nbr", "_cust_src")
            .withColumnRenamed("line_no", "_pos"))
    if kind != "shipment-milestone":
        rows = collapse_repeated_ids(rows, cols)
    return rows.withColumn("_ts", parse_event_time(F.col("event_date"), keep_sentinel=True))


def collapse_repeated_ids(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Rows sharing ``id`` in a file and record type: last values, first position.

    A hash aggregate with map-side partial aggregation, so a repeated id
    never gathers its rows in one place before they are combined.
    """
    value_cols = [c for c in cols if c not in ("id", "record_type")] + ["customer_id"]
    agg = (rows.groupBy("file_path", "record_type", "id")
           .agg(F.min("_pos").alias("_pos"),
                F.max_by(F.struct(*value_cols), F.col("_pos")).alias("_last")))
    return agg.select("file_path", "_pos", "record_type", "id", "_last.*")


def _order_key() -> list[Column]:
    return [F.col("_ts").asc_nulls_first(), F.col("_pos").asc()]


def compared_fields(kind: str) -> list[str]:
    """Fields compared and serialised for a kind, in message order."""
    extra = X12_COLUMNS if kind == "shipment-milestone" else []
    return KIND_COLUMNS[kind] + extra + ["customer_id"]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def diff_entries(fields: list[str], older: str, newer: str) -> Column:
    """Array of ``(field, {old, new})`` for fields whose newer value is set and differs.

    Built as one SQL expression, so a wide row costs one expression, not one
    per field.
    """
    items = ", ".join(
        f"named_struct('key', '{f}', 'value', named_struct('old', {_q(older)}.{_q(f)}, 'new', {_q(newer)}.{_q(f)}))"
        for f in fields)
    return F.expr(f"filter(array({items}), e -> e.value.new IS NOT NULL AND NOT (e.value.old <=> e.value.new))")


def annotate_steps(rows: DataFrame, kind: str) -> DataFrame:
    """Every NEW row with its diff step, from one window over ``(file_path, file_nbr)``.

    Adds ``_newer`` (the row's compared fields), ``_older`` (the NEW row
    before it, else the shipment's latest OLD row; null when the shipment
    has no OLD row), ``step`` (1-based among the shipment's NEW rows),
    ``_last`` (the last NEW row), ``_last_customer`` (that row's customer)
    and ``entries`` (the changed fields). A
    shipment lives inside one file, so a window partition never exceeds a
    file, however often a shipment recurs across files.
    """
    if kind == "all":
        fields = UNION_COLUMNS + X12_COLUMNS + ["customer_id", "_kind"]
    else:
        fields = compared_fields(kind)
    part = Window.partitionBy("file_path", "file_nbr")
    ordered = part.orderBy(*_order_key())
    is_new = F.col("record_type") == "NEW"
    is_old = F.col("record_type") == "OLD"
    cells = F.struct(*fields)
    # Each row's values travel to the window once, in the column of its side.
    keys = [c for c in rows.columns if c not in fields or c in ("file_nbr", "record_type")]
    sides = rows.select(*keys, F.when(is_new, cells).alias("_newer"), F.when(is_old, cells).alias("_was"))
    w = sides.select(*keys, "_newer",
                     F.last("_was", ignorenulls=True).over(
                         ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_old"),
                     F.last("_newer", ignorenulls=True).over(
                         ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_new"),
                     F.sum(is_new.cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
                     .cast("int").alias("step"),
                     F.sum(is_new.cast("int")).over(part).alias("_n_new"),
                     F.last("_newer.customer_id", ignorenulls=True).over(
                         ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_last_customer"))
    w = w.where(is_new)
    has_old = F.col("_old").isNotNull()
    return w.select(*[F.col(c) if c in keys else F.col(f"_newer.{c}").alias(c) for c in rows.columns],
                    "_newer", "_old", "step", "_last_customer",
                    F.coalesce(F.col("_prev_new"), F.col("_old")).alias("_older"),
                    (F.col("step") == F.col("_n_new")).alias("_last")).withColumn(
        "entries", F.when(has_old, _by_kind({k: diff_entries(compared_fields(k), "_older", "_newer")
                                             for k in ALL_KINDS}) if kind == "all"
                          else diff_entries(fields, "_older", "_newer")))


def diff_steps(rows: DataFrame, kind: str, last_only: bool) -> DataFrame:
    """Each NEW row against its predecessor, for shipments with OLD and NEW rows.

    Output: ``file_path, file_nbr, step, _last, _last_customer, _newer, entries``. With
    ``last_only`` only the last step of each shipment is kept.
    """
    steps = annotate_steps(rows, kind).where(F.col("_old").isNotNull())
    if last_only:
        steps = steps.where("_last")
    return steps.select("file_path", "file_nbr", "step", "_last", "_last_customer", "_newer", "entries")


# --------------------------------------------------------------------------- bodies

def _json(names: list[str], keep_nulls: bool = False, literals: str = "") -> Column:
    """``to_json`` of the named columns (in order) plus literal fields, as one SQL expression."""
    fields = ", ".join(f"'{n}', {_q(n)}" for n in names)
    opts = ", map('ignoreNullFields', 'false')" if keep_nulls else ""
    return F.expr(f"to_json(named_struct({fields}{literals}){opts})")


def _full_body(rows: DataFrame, kind: str) -> Column:
    cols = KIND_COLUMNS[kind]
    tail = ", 'SNS_FLAG', 'FULL', 'published', false"
    if kind == "shipment-milestone" and "_x12_matched" in rows.columns:
        return F.when(F.col("_x12_matched"), _json(cols + X12_COLUMNS + ["customer_id"], True, tail)
                      ).otherwise(_json(cols + ["customer_id"], True, tail))
    return _json(cols + ["customer_id"], True, tail)


def _diff_body(changes: Column) -> Column:
    return F.to_json(F.struct(
        F.col("_newer.id").alias("id"), F.col("file_nbr"), F.col("_newer.customer_id").alias("customer_id"),
        changes.alias("changes"), F.lit("DIFF").alias("SNS_FLAG"), F.lit(False).alias("published")))


def _message(kind: Column, mid: Column, cid: Column, body: Column, order: Column, changed: Column) -> Column:
    return F.struct(kind.alias("message_kind"), mid.alias("id"), F.col("file_nbr"), cid.alias("customer_id"),
                    body.alias("body"), order.cast("long").alias("_order"), changed.cast("int").alias("_changed"))


def last_step_messages(annotated: DataFrame, kind: str) -> DataFrame:
    """FULL messages and last-step DIFF messages in one pass over annotated NEW rows.

    Every NEW row yields its FULL message; the last NEW row of a shipment
    with an OLD row also yields the DIFF, so the rows are scanned, joined and
    shuffled once for both kinds of message.
    """
    full = _message(F.lit("FULL"), F.col("id"), F.col("customer_id"), _full_body(annotated, kind),
                    F.col("_pos"), F.lit(0))
    diff = F.when(F.col("_last") & F.col("_old").isNotNull(), _message(
        F.lit("DIFF"), F.col("_newer.id"), F.col("_newer.customer_id"),
        _diff_body(F.map_from_entries(F.col("entries"))), F.lit(None), F.size("entries")))
    out = annotated.select("file_path", F.explode(F.array_compact(F.array(full, diff))).alias("_m"))
    return out.select("file_path", "_m.*")


def full_and_history_messages(annotated: DataFrame, kind: str) -> DataFrame:
    """FULL messages and diff-history DIFF messages from one aggregate per file and shipment.

    The annotated rows are already partitioned by ``(file_path, file_nbr)``
    by their window, so this aggregate adds no shuffle and the feed is read
    once for both kinds of message; the arrays it builds hold one
    shipment's rows of one file.
    """
    full = _message(F.lit("FULL"), F.col("id"), F.col("customer_id"), _full_body(annotated, kind),
                    F.col("_pos"), F.lit(0))
    has_old = F.col("_old").isNotNull()
    grouped = annotated.groupBy("file_path", "file_nbr").agg(
        F.collect_list(full).alias("_fulls"),
        F.sort_array(F.collect_list(F.when(has_old, F.struct("step", "entries")))).alias("_steps"),
        F.max_by(F.col("_newer"), F.col("step")).alias("_newer"),
        F.sum(F.when(has_old, F.size("entries"))).alias("_changed"),
        F.bool_or(has_old).alias("_has_old"))
    changes = F.transform(F.col("_steps"), lambda st: F.map_from_entries(st["entries"]))
    diff = F.when(F.col("_has_old"), _message(F.lit("DIFF"), F.col("_newer.id"), F.col("_newer.customer_id"),
                                              _diff_body(changes), F.lit(None), F.col("_changed")))
    out = grouped.select("file_path", F.explode(F.array_compact(F.concat(F.col("_fulls"), F.array(diff)))).alias("_m"))
    return out.select("file_path", "_m.*")


def sign_messages(messages: DataFrame, subs: DataFrame, event_type: str) -> DataFrame:
    """Keep messages of subscribed customers and add the hex HMAC-SHA256 signature.

    The secret never leaves this step: only the derived pads are joined and
    they are dropped after signing.
    """
    secrets = subscriber_secrets(subs, event_type)
    signed = messages.join(secrets, F.col("customer_id") == F.col("_sub_customer"), "inner")
    return signed.withColumn("signature", hmac_sha256_hex(F.col("body"), F.col("_ipad"), F.col("_opad"))) \
        .drop("_sub_customer", "_ipad", "_opad")


def kind_messages(feed: DataFrame, customers: DataFrame, subs: DataFrame, kind: str,
                  x12: DataFrame | None = None, stage: str = "prod", keep_order: bool = False) -> DataFrame:
    """Signed FULL and DIFF messages of one feed kind."""
    rows = annotate_steps(accepted_rows(feed, customers, kind, x12, stage), kind)
    if kind == "shipment-milestone":
        msgs = full_and_history_messages(rows, kind)
    else:
        msgs = last_step_messages(rows, kind)
    signed = sign_messages(msgs, subs, KIND_EVENT_TYPE[kind])
    cols = MESSAGE_COLUMNS + (["_order", "_changed"] if keep_order else [])
    return signed.select(*cols)


def shipment_messages(feed: DataFrame, customers: DataFrame, subs: DataFrame, stage: str = "prod") -> DataFrame:
    """Signed FULL and last-step DIFF messages of shipment files (ShipmentUpdates)."""
    return kind_messages(feed, customers, subs, "shipment-info", stage=stage)


def invoice_messages(feed: DataFrame, customers: DataFrame, subs: DataFrame, stage: str = "prod") -> DataFrame:
    """Signed FULL and last-step DIFF messages of invoice files (CustomerInvoices)."""
    return kind_messages(feed, customers, subs, "customer-invoices", stage=stage)


def milestone_messages(feed: DataFrame, x12: DataFrame, customers: DataFrame, subs: DataFrame,
                       stage: str = "prod") -> DataFrame:
    """Signed FULL and diff-history messages of milestone files (Milestone)."""
    return kind_messages(feed, customers, subs, "shipment-milestone", x12=x12, stage=stage)


ALL_KINDS = list(KIND_COLUMNS)
UNION_COLUMNS = [c for c in VALUE_COLUMNS if any(c in cols for cols in KIND_COLUMNS.values())]
#: What decides which messages a file has and whom they go to.
ROUTING_COLUMNS = ["record_type", "id", "file_nbr", "bill_to_nbr", "source_system", "event_date"]


def _by_kind(exprs: dict[str, Column]) -> Column:
    """CASE over the row's ``_kind``."""
    out = None
    for k, e in exprs.items():
        out = F.when(F.col("_kind") == k, e) if out is None else out.when(F.col("_kind") == k, e)
    return out


def all_kind_rows(feed: DataFrame, customers: DataFrame, x12: DataFrame | None, stage: str = "prod",
                  columns: list[str] = UNION_COLUMNS) -> DataFrame:
    """Accepted rows of all three kinds from one scan of the feed.

    The per-kind rules are conditions on ``_kind``: sources are excluded for
    milestones only, X12 codes attach to milestone rows only, and repeated
    ids collapse for shipments and invoices only (a milestone row keeps its
    own group by its position). ``columns`` are the value columns to carry,
    and without ``x12`` no codes are attached.
    """
    kind = feed_kind(F.col("file_path"), stage)
    rows = (feed.select("file_path", "line_no", *columns, kind.alias("_kind"))
            .where(F.col("_kind").isNotNull() & (F.length("bill_to_nbr") > 0)
                   & F.col("record_type").isin("OLD", "NEW")
                   & ~((F.col("_kind") == "shipment-milestone") & F.col("source_system").eqNullSafe("EE")))
            .fillna("NA", subset=columns))
    if x12 is not None:
        coded = (F.col("_kind") == "shipment-milestone") & (F.col("order_status") == F.col("_x12_status"))
        rows = rows.join(x12_lookup(x12), coded, "left")
        rows = rows.select(*[c for c in rows.columns if c not in ("_x12", "_x12_status")],
                           F.col("_x12_status").isNotNull().alias("_x12_matched"),
                           F.col("_x12.x12_cd").alias("x12_cd"), F.col("_x12.x12_event_desc").alias("x12_event_desc"))
    cust = customer_lookup(customers)
    rows = (rows.join(cust, (F.col("bill_to_nbr") == F.col("_cust_nbr")) & (F.col("source_system") == F.col("_cust_src")),
                      "inner").drop("_cust_nbr", "_cust_src").withColumnRenamed("line_no", "_pos"))
    value_cols = [c for c in rows.columns if c not in ("file_path", "_pos", "record_type", "id")]
    keep_own = F.when(F.col("_kind") == "shipment-milestone", F.col("_pos"))
    agg = (rows.groupBy("file_path", "record_type", "id", keep_own.alias("_own"))
           .agg(F.min("_pos").alias("_pos"), F.max_by(F.struct(*value_cols), F.col("_pos")).alias("_last")))
    rows = agg.select("file_path", "_pos", "record_type", "id", "_last.*")
    return rows.withColumn("_ts", parse_event_time(F.col("event_date"), keep_sentinel=True))


def all_messages(feed: DataFrame, x12: DataFrame, customers: DataFrame, subs: DataFrame,
                 stage: str = "prod", keep_order: bool = False) -> DataFrame:
    """Signed messages of all three kinds from one scan, one window and one aggregate.

    Shipments and invoices get last-step DIFFs, milestones the diff
    history; bodies and compared fields follow each row's kind.
    """
    rows = annotate_steps(all_kind_rows(feed, customers, x12, stage), "all")
    full_body = _by_kind({k: _full_body(rows, k) for k in ALL_KINDS})
    full = _message(F.lit("FULL"), F.col("id"), F.col("customer_id"), full_body, F.col("_pos"), F.lit(0))
    has_old = F.col("_old").isNotNull()
    grouped = rows.groupBy("file_path", "file_nbr").agg(
        F.first("_kind").alias("_kind"), F.collect_list(full).alias("_fulls"),
        F.sort_array(F.collect_list(F.when(has_old, F.struct("step", "entries")))).alias("_steps"),
        F.max_by(F.col("_newer"), F.col("step")).alias("_newer"), F.bool_or(has_old).alias("_has_old"))
    last = F.element_at(F.col("_steps"), -1)["entries"]
    history = F.transform(F.col("_steps"), lambda st: F.map_from_entries(st["entries"]))
    body = F.when(F.col("_kind") == "shipment-milestone", _diff_body(history)).otherwise(
        _diff_body(F.map_from_entries(last)))
    changed = F.when(F.col("_kind") == "shipment-milestone",
                     F.aggregate(F.col("_steps"), F.lit(0), lambda acc, st: acc + F.size(st["entries"]))
                     ).otherwise(F.size(last))
    diff = F.when(F.col("_has_old"), _message(F.lit("DIFF"), F.col("_newer.id"), F.col("_newer.customer_id"),
                                              body, F.lit(None), changed))
    msgs = grouped.select("file_path", "_kind", F.explode(F.array_compact(F.concat(F.col("_fulls"), F.array(diff))))
                          .alias("_m")).select("file_path", "_kind", "_m.*")
    et = _by_kind({k: F.lit(v) for k, v in KIND_EVENT_TYPE.items()})
    secrets = (subs.where(F.col("event_type").isin(*KIND_EVENT_TYPE.values()) & F.col("shared_secret").isNotNull())
               .groupBy(F.col("customer_id").alias("_sub_customer"), F.col("event_type").alias("_sub_type"))
               .agg(F.min("shared_secret").alias("_secret")))
    khex, ipad, opad = hmac_pads("_secret")
    secrets = secrets.withColumn("_key_hex", khex).select("_sub_customer", "_sub_type", ipad.alias("_ipad"),
                                                          opad.alias("_opad"))
    signed = msgs.withColumn("_type", et).join(
        secrets, (F.col("customer_id") == F.col("_sub_customer")) & (F.col("_type") == F.col("_sub_type")), "inner")
    signed = signed.withColumn("signature", hmac_sha256_hex(F.col("body"), F.col("_ipad"), F.col("_opad")))
    cols = MESSAGE_COLUMNS + (["_order", "_changed"] if keep_order else [])
    return signed.select(*cols)


def subscribed(messages: DataFrame, subs: DataFrame) -> DataFrame:
    """The messages whose customer subscribes to their kind and has a secret to sign with."""
    who = subs.where(F.col("event_type").isin(*KIND_EVENT_TYPE.values()) & F.col("shared_secret").isNotNull()).select(
        "customer_id", F.col("event_type").alias("_type"))
    typed = messages.withColumn("_type", _by_kind({k: F.lit(v) for k, v in KIND_EVENT_TYPE.items()}))
    return typed.join(who, ["customer_id", "_type"], "left_semi").drop("_type")


def _one_by_one(new_rows: DataFrame, has_diff: Column, changed: Column) -> DataFrame:
    """A FULL message for each NEW row, and a DIFF for those that have one; nothing is gathered."""
    def message(kind: str, n: Column) -> Column:
        return F.struct(F.lit(kind).alias("message_kind"), n.cast("int").alias("_changed"))

    both = F.array_compact(F.array(message("FULL", F.lit(0)), F.when(has_diff, message("DIFF", changed))))
    place = F.when(F.col("_m.message_kind") == "FULL", F.col("_pos")).otherwise(0).cast("long").alias("line_no")
    return new_rows.select("file_path", "_kind", "file_nbr", "customer_id", "_pos", F.explode(both).alias("_m")).select(
        "file_path", "_kind", "file_nbr", "customer_id", place, "_m.*")


def message_addressees(feed: DataFrame, customers: DataFrame, subs: DataFrame, stage: str = "prod") -> DataFrame:
    """Kind, file, shipment, customer and feed row (0 for a DIFF) of every message of all three kinds, without its body.

    For counting: only the columns that decide which messages exist are read.
    """
    rows = all_kind_rows(feed, customers, None, stage, ROUTING_COLUMNS)
    part = Window.partitionBy("file_path", "file_nbr")
    newest = part.orderBy((F.col("record_type") == "NEW").desc(), F.col("_ts").desc_nulls_last(), F.col("_pos").desc())
    rows = rows.select("file_path", "_kind", "file_nbr", "customer_id", "record_type", "_pos",
                       F.bool_or(F.col("record_type") == "OLD").over(part).alias("_has_old"),
                       (F.row_number().over(newest) == 1).alias("_last")).where("record_type = 'NEW'")
    return subscribed(_one_by_one(rows, F.col("_last") & F.col("_has_old"), F.lit(None)).drop("_changed"), subs)


def message_changes(feed: DataFrame, x12: DataFrame, customers: DataFrame, subs: DataFrame,
                    stage: str = "prod") -> DataFrame:
    """As :func:`message_addressees`, with ``_changed``: how many changed fields each DIFF lists."""
    rows = annotate_steps(all_kind_rows(feed, customers, x12, stage), "all")
    own = F.size("entries")
    changed = F.when(F.col("_kind") == "shipment-milestone",
                     F.sum(own).over(Window.partitionBy("file_path", "file_nbr"))).otherwise(own)
    rows = rows.select("file_path", "_kind", "file_nbr", "customer_id", "_pos",
                       (F.col("_last") & F.col("_old").isNotNull()).alias("_diff"), changed.alias("_listed"))
    return subscribed(_one_by_one(rows, F.col("_diff"), F.col("_listed")), subs)


def milestone_diff_cells(feed: DataFrame, x12: DataFrame, customers: DataFrame, stage: str = "prod") -> DataFrame:
    """Which fields changed at each NEW milestone step, and for which customer.

    The long form of the milestone diff history: one row per file, shipment,
    step and changed field. It never builds the per-shipment history array,
    so a long-lived shipment stays spread over tasks.
    """
    rows = accepted_rows(feed, customers, "shipment-milestone", x12, stage)
    steps = diff_steps(rows, "shipment-milestone", last_only=False)
    return (steps.select("file_path", "file_nbr", F.col("_last_customer").alias("customer_id"), "step",
                         F.explode("entries").alias("e"))
            .select("file_path", "file_nbr", "customer_id", "step",
                    F.col("e.key").alias("field"), F.col("e.value.old").alias("old_value"),
                    F.col("e.value.new").alias("new_value")))
