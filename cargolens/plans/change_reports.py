"""Reports and time-series operations over the status change stream.

The change stream (``milestone_changes``) holds one row per delivered
record; a record delivered twice appears twice with the same ``event_id``.
Most reports first keep one row per ``event_id`` and read the order number,
status and event time from the tagged row image.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.feed import SENTINEL_TIME, parse_event_time_ms
from cargolens.functions.status import STOP2_CODES, is_known, stop_of
from cargolens.operators import ordered as O
from cargolens.operators import stats as S
from cargolens.plans.tracking import IMAGE_FIELDS, decode_changes, distinct_changes

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def decoded_changes(changes: DataFrame) -> DataFrame:
    """One row per event id with ``order_no``, ``status`` and ``event_text`` (tag S)."""
    d = decode_changes(distinct_changes(changes))
    return d.withColumnsRenamed({"FK_OrderNo": "order_no", "FK_OrderStatusId": "status",
                                 "EventDateTime": "event_text"})


def _order_changes(changes: DataFrame) -> DataFrame:
    """Distinct records that name an order, with the order sort key and a day bucket."""
    d = decoded_changes(changes).where(F.col("order_no").isNotNull())
    return d.withColumn("_b", O.time_bucket(F.col("arrival_ts")))


def _arrival_order() -> list[Column]:
    return [F.unix_micros("arrival_ts"), F.col("seq_nbr"), F.col("event_id")]


# --------------------------------------------------------------------------- images

def change_image_flatten(changes: DataFrame) -> DataFrame:
    """Every row with each image field's value and type tag as columns."""
    d = decode_changes(changes)
    cols = []
    for f in IMAGE_FIELDS:
        cols += [F.col(f"{f}_any").alias(f"{f}_value"), F.col(f"{f}_tag")]
    return d.select("event_id", "seq_nbr", *cols)


def dedup_change_records(changes: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Every delivered row, flagging the one kept per event id and repeated UUids.

    Copies of a record are identical, so they are counted rather than
    sorted: the rows are reduced to (distinct row, copies) with a partial
    aggregate and expanded back, in chunks, with the first copy of the
    earliest row of each event id marked ``keep``.
    """
    d = decode_changes(changes).select("event_id", "seq_nbr", "arrival_ts", F.col("UUid").alias("uuid"),
                                       "new_image")
    distinct = d.groupBy("event_id", "seq_nbr", "arrival_ts", "uuid", "new_image").agg(
        F.count(F.lit(1)).alias("_dup"))
    per_id = distinct.groupBy("event_id").agg(
        F.sum("_dup").alias("copies"),
        F.min(F.struct("seq_nbr", "arrival_ts", "new_image")).alias("_first"))
    rows = distinct.join(per_id, "event_id")
    is_first = ((F.col("seq_nbr") == F.col("_first.seq_nbr")) & F.col("arrival_ts").eqNullSafe(F.col("_first.arrival_ts"))
                & (F.col("new_image") == F.col("_first.new_image")))
    rows = rows.withColumn("_is_first", is_first)
    kept = rows.where("_is_first").select("event_id", "seq_nbr", "arrival_ts", "uuid")
    first_use = kept.where(F.col("uuid").isNotNull()).groupBy(F.col("uuid").alias("_key")).agg(
        F.min(F.struct("seq_nbr", "arrival_ts", "event_id")).alias("_u"))
    # Rows without a uuid get keys of their own, which match nothing and spread over all partitions.
    rows = rows.withColumn("_key", F.coalesce("uuid", F.concat(F.lit("\0"), "event_id"))).join(first_use, "_key", "left").withColumn(
        "_uuid_repeat", F.col("_is_first") & F.col("uuid").isNotNull()
        & (F.struct("seq_nbr", "arrival_ts", "event_id") != F.col("_u")))
    parts = rows.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_dup") - 1) / chunk))).alias("_c"))
    parts = parts.repartition("event_id", "_c")
    out = parts.select("*", F.explode(F.sequence(F.col("_c") * chunk + 1,
                                                 F.least(F.col("_dup"), (F.col("_c") + 1) * chunk))).alias("_i"))
    keep = F.col("_is_first") & (F.col("_i") == 1)
    return out.select("event_id", "seq_nbr", "copies", keep.alias("keep"), "uuid",
                      (keep & F.col("_uuid_repeat")).alias("uuid_repeat"))


def status_frequencies(changes: DataFrame) -> DataFrame:
    """Count and share of every status text, flagging all most-frequent codes."""
    d = decode_changes(changes)
    total = changes.agg(F.count(F.lit(1)))
    g = d.groupBy(F.col("FK_OrderStatusId").alias("status")).agg(F.count(F.lit(1)).alias("n"))
    top = g.where(F.col("status").isNotNull()).agg(F.max("n"))
    return g.select("status", "n", (F.col("n") / total.scalar()).alias("share"),
                    (F.col("status").isNotNull() & (F.col("n") == top.scalar())).alias("is_mode"))


def status_codes_encoded(changes: DataFrame) -> DataFrame:
    """A stable integer code per status text: known codes first, each group sorted."""
    d = decode_changes(changes).where(F.col("FK_OrderStatusId").isNotNull())
    g = d.groupBy(F.col("FK_OrderStatusId").alias("status")).agg(F.count(F.lit(1)).alias("records"))
    g = g.withColumn("known", is_known(F.col("status")))
    g = O.global_positions(g, [F.col("known").desc(), F.col("status")], "_pos")
    return g.select("status", "known", (F.col("_pos") - 1).cast("int").alias("code"), "records")


# --------------------------------------------------------------------------- per order

def order_status_span(changes: DataFrame) -> DataFrame:
    """First and last status per order and open-high-low-close of its stop numbers."""
    d = decoded_changes(changes)
    t = parse_event_time_ms(F.col("event_text"))
    d = d.where(F.col("order_no").isNotNull() & is_known(F.col("status")) & (F.col("event_text") != SENTINEL_TIME)
                & t.isNotNull()).withColumn("_t", t).withColumn("_stop", stop_of(F.col("status")))
    key = F.struct("_t", "seq_nbr", "event_id")
    return d.groupBy("order_no").agg(
        F.min_by("status", key).alias("first_status"), F.max_by("status", key).alias("last_status"),
        F.min_by("_stop", key).alias("stop_open"), F.max("_stop").alias("stop_high"),
        F.min("_stop").alias("stop_low"), F.max_by("_stop", key).alias("stop_close"),
        F.count(F.lit(1)).alias("changes"))


def change_gaps(changes: DataFrame) -> DataFrame:
    """Per order: time since the previous change and whether the status changed."""
    d = _order_changes(changes)
    cur = F.struct(F.col("status").alias("s"), F.unix_micros("arrival_ts").alias("t"))
    d = O.carry_last(d, ["order_no"], "_b", _arrival_order(), cur, "_prev", include_current=False)
    has_prev = F.col("_prev").isNotNull()
    return d.select("event_id", "order_no", "status", F.col("_prev.s").alias("prev_status"),
                    F.when(has_prev, (F.unix_micros("arrival_ts") - F.col("_prev.t")) / 1e6).alias("gap_seconds"),
                    F.when(has_prev, ~F.col("status").eqNullSafe(F.col("_prev.s"))).alias("status_changed"))


def running_change_count(changes: DataFrame) -> DataFrame:
    """Per order, in arrival order: running count of changes and of stop-2 statuses."""
    d = _order_changes(changes)
    order = _arrival_order()
    d = O.scan_keys(d, ["order_no"], "_b", order, position="_p",
                    running={"_s2": ("sum", F.col("status").isin(STOP2_CODES).cast("int")),
                             "first_arrival": ("min", F.col("arrival_ts"))})
    return d.select("event_id", "order_no", (F.col("_p") + 1).alias("running_changes"),
                    F.coalesce(F.col("_s2"), F.lit(0)).cast("long").alias("running_stop2"), "first_arrival")


def trailing_day_changes(changes: DataFrame) -> DataFrame:
    """Per order: changes (and distinct statuses) in the 24 hours up to each arrival."""
    d = _order_changes(changes).select("event_id", "order_no", "status", F.unix_micros("arrival_ts").alias("_us"))
    out = O.trailing_counts(d, ["order_no"], "_us", DAY_US, "status", "changes_24h", "distinct_status_24h")
    return out.select("event_id", "order_no", "changes_24h", "distinct_status_24h")


def first_last_changes(changes: DataFrame, k: int = 2) -> DataFrame:
    """The first ``k`` and last ``k`` changes of each order, with positions from both ends.

    Both ends are per-order top-k filters, which Spark applies inside each
    partition before bringing the rows of an order together.
    """
    d = _order_changes(changes).select("event_id", "order_no", "arrival_ts", "seq_nbr")
    asc = Window.partitionBy("order_no").orderBy(F.col("arrival_ts"), F.col("seq_nbr"), F.col("event_id"))
    desc = Window.partitionBy("order_no").orderBy(F.col("arrival_ts").desc(), F.col("seq_nbr").desc(),
                                                  F.col("event_id").desc())
    head = d.withColumn("head_pos", F.row_number().over(asc)).where(F.col("head_pos") <= k)
    tail = d.withColumn("tail_pos", F.row_number().over(desc)).where(F.col("tail_pos") <= k)
    n = d.groupBy("order_no").agg(F.count(F.lit(1)).alias("_n"))
    ends = (head.select("event_id", "order_no", "head_pos").unionByName(
        tail.select("event_id", "order_no", "tail_pos"), allowMissingColumns=True)
        .groupBy("event_id", "order_no").agg(F.max("head_pos").alias("h"), F.max("tail_pos").alias("t")))
    ends = ends.join(n, "order_no")
    return ends.select("event_id", "order_no",
                       F.coalesce(F.col("h"), F.col("_n") - F.col("t") + 1).cast("long").alias("head_pos"),
                       F.coalesce(F.col("t"), F.col("_n") - F.col("h") + 1).cast("long").alias("tail_pos"))


def daily_status_fill(changes: DataFrame) -> DataFrame:
    """Each order's status at the end of every day, carried forward to the data's last day."""
    d = _order_changes(changes).where(is_known(F.col("status")))
    d = d.withColumn("day", F.to_date("arrival_ts"))
    last_day = changes.agg(F.max(F.to_date("arrival_ts"))).scalar()
    per_day = d.groupBy("order_no", "day").agg(
        F.max_by("status", F.struct(*_arrival_order())).alias("_s"))
    first = per_day.groupBy("order_no").agg(F.min("day").alias("_first"))
    grid = first.select("order_no", F.explode(F.sequence("_first", last_day)).alias("day"))
    g = grid.join(per_day, ["order_no", "day"], "left")
    g = g.withColumn("_b", F.floor(F.unix_date("day") / 32).cast("long"))
    g = O.carry_last(g, ["order_no"], "_b", [F.unix_date("day")], F.col("_s"), "status")
    return g.select("order_no", "day", "status", F.col("_s").isNotNull().alias("observed"))


def eta_window_changes(changes: DataFrame, headers: DataFrame, hours: int = 24) -> DataFrame:
    """Changes whose event time lies in the ``hours`` before the order's promised arrival."""
    d = decoded_changes(changes)
    t = parse_event_time_ms(F.col("event_text"))
    d = d.where((F.col("event_text") != SENTINEL_TIME) & t.isNotNull()).withColumn("event_time", t)
    eta = parse_event_time_ms(F.col("eta_datetime"))
    h = (headers.where((F.col("eta_datetime") != SENTINEL_TIME) & eta.isNotNull())
         .select(F.col("order_no").alias("_o"), F.col("order_no").cast("string").alias("_otext"), eta.alias("eta")))
    j = d.join(h, F.col("order_no") == F.col("_otext"))
    diff = F.unix_micros("eta") - F.unix_micros("event_time")
    j = j.where((diff >= 0) & (diff < F.lit(hours * HOUR_US)))
    return j.select("event_id", F.col("_o").alias("order_no"), "event_time", "eta",
                    (diff / F.lit(float(HOUR_US))).alias("hours_before"))


# --------------------------------------------------------------------------- calendar and time

def event_date_parts(changes: DataFrame) -> DataFrame:
    """Calendar fields of each change's event time (Monday is weekday 0)."""
    d = decoded_changes(changes)
    t = parse_event_time_ms(F.col("event_text"))
    d = d.withColumn("event_time", t).where(F.col("event_time").isNotNull())
    ts = F.col("event_time")
    day = F.to_date(ts)
    q_end = F.last_day(F.make_date(F.year(ts), F.quarter(ts) * 3, F.lit(1)))
    yr = F.year(ts)
    leap = ((yr % 4 == 0) & (yr % 100 != 0)) | (yr % 400 == 0)
    return d.select("event_id", "event_time", yr.alias("year"), F.month(ts).alias("month"),
                    F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"), F.minute(ts).alias("minute"),
                    F.second(ts).alias("second"), F.weekday(ts).alias("weekday"), F.weekofyear(ts).alias("iso_week"),
                    F.quarter(ts).alias("quarter"), F.dayofyear(ts).alias("day_of_year"),
                    (day == F.last_day(ts)).alias("is_month_end"), (day == q_end).alias("is_quarter_end"),
                    leap.alias("is_leap_year"))


def arrival_rounding(changes: DataFrame, minutes: int = 15) -> DataFrame:
    """Arrival floored, ceiled and rounded (half to even) to ``minutes``, and as text."""
    d = distinct_changes(changes)
    step = minutes * 60 * 1_000_000
    us = F.unix_micros("arrival_ts").cast("decimal(20,0)")
    k = us / F.lit(step)

    def to_ts(n: Column) -> Column:
        return F.timestamp_micros((n * F.lit(step)).cast("long"))
    return d.select("event_id", "arrival_ts", to_ts(F.floor(k)).alias("floor15"), to_ts(F.ceil(k)).alias("ceil15"),
                    to_ts(F.bround(k, 0)).alias("round15"), F.date_trunc("day", "arrival_ts").alias("day_start"),
                    F.date_format("arrival_ts", "yyyy-MM-dd HH:mm").alias("label"))


def arrival_local_time(changes: DataFrame, zone: str = "America/Chicago") -> DataFrame:
    """Arrival as local wall-clock time, in the ledger's text format, and its UTC offset."""
    d = distinct_changes(changes)
    local = F.from_utc_timestamp("arrival_ts", zone)
    return d.select("event_id", local.cast("timestamp_ntz").alias("local_ts"),
                    F.date_format(local, "yyyy:MM:dd HH:mm:ss").alias("ledger_text"),
                    ((F.unix_micros(local) - F.unix_micros("arrival_ts")) / F.lit(HOUR_US)).cast("int")
                    .alias("utc_offset_hours"))


def add_business_days(day: Column, n: int) -> Column:
    """The ``n``-th Monday-to-Friday day after ``day`` (n >= 1)."""
    w = F.weekday(day)
    to_monday = F.when(w == 5, 2).when(w == 6, 1).otherwise(0)
    start = F.date_add(day, to_monday)
    sw = F.weekday(start)
    base = F.when(to_monday > 0, F.lit(n - 1)).otherwise(F.lit(n))
    total = sw + base
    return F.date_add(start, (F.floor(total / 5) * 7 + total % 5 - sw).cast("int"))


def eta_business_offsets(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Promised arrival shifted by two business days and one month, and its lead time."""
    eta = parse_event_time_ms(F.col("eta_datetime"))
    h = headers.where((F.col("eta_datetime") != SENTINEL_TIME) & eta.isNotNull()).withColumn("_eta", eta)
    first = (decode_changes(changes).where(F.col("FK_OrderNo").isNotNull())
             .groupBy(F.col("FK_OrderNo").alias("_o")).agg(F.min("arrival_ts").alias("_first")))
    j = h.join(first, F.col("order_no").cast("string") == F.col("_o"), "left")
    lead_us = F.unix_micros("_eta") - F.unix_micros("_first")
    days = F.when(lead_us >= 0, F.floor(lead_us / DAY_US)).otherwise(F.ceil(lead_us / DAY_US))
    rest = lead_us - days * DAY_US
    hours = F.when(rest >= 0, F.floor(rest / HOUR_US)).otherwise(F.ceil(rest / HOUR_US))
    d = F.to_date("_eta")
    return j.select("order_no", d.alias("eta_date"), add_business_days(d, 2).alias("plus2_bd"),
                    F.add_months(d, 1).alias("plus1_month"), days.cast("int").alias("lead_days"),
                    hours.cast("int").alias("lead_hours"))


def business_calendar(changes: DataFrame, holidays: list | None = None) -> DataFrame:
    """Every day of the stream's arrival span with weekday, ISO week and business-day numbering."""
    span = changes.agg(F.min(F.to_date("arrival_ts")).alias("a"), F.max(F.to_date("arrival_ts")).alias("b"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    hol = F.array(*[F.lit(h).cast("date") for h in (holidays or [])]) if holidays else F.array().cast("array<date>")
    biz = (F.weekday("day") < 5) & ~F.array_contains(hol, F.col("day"))
    days = days.withColumn("business_day", biz)
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", F.weekday("day").alias("weekday"), F.weekofyear("day").alias("iso_week"),
                       (F.col("day") == F.last_day("day")).alias("month_end"), "business_day",
                       F.sum(F.col("business_day").cast("int")).over(w).cast("int").alias("business_day_no"))


def hourly_change_counts(changes: DataFrame) -> DataFrame:
    """Records, distinct records and orders per arrival hour, empty hours included."""
    d = decode_changes(changes).withColumn("hour_start", F.date_trunc("hour", "arrival_ts"))
    g = d.groupBy("hour_start").agg(F.count(F.lit(1)).alias("records"),
                                    F.count_distinct("event_id").alias("distinct_records"),
                                    F.count_distinct("FK_OrderNo").alias("orders"))
    span = changes.agg(F.date_trunc("hour", F.min("arrival_ts")).alias("a"),
                       F.date_trunc("hour", F.max("arrival_ts")).alias("b"))
    hours = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 hour"))).alias("hour_start"))
    out = hours.join(g, "hour_start", "left")
    return out.select("hour_start", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in ("records", "distinct_records", "orders")])


def weighted_daily_volume(changes: DataFrame) -> DataFrame:
    """Triangular-weighted 3-day moving average of daily change counts per stop."""
    d = decoded_changes(changes).withColumn("stop", stop_of(F.col("status"))).where(F.col("stop").isNotNull())
    d = d.withColumn("day", F.to_date("arrival_ts"))
    g = d.groupBy("stop", "day").agg(F.count(F.lit(1)).alias("records"))
    span = g.agg(F.struct(F.min("day").alias("a"), F.max("day").alias("b"))).scalar()
    grid = g.select("stop").distinct().select("stop", F.explode(F.sequence(span["a"], span["b"])).alias("day"))
    s = grid.join(g, ["stop", "day"], "left").fillna(0, subset=["records"])
    w = Window.partitionBy("stop").orderBy("day")
    wma = (F.lag("records", 2).over(w) + 2 * F.lag("records", 1).over(w) + 3 * F.col("records")) / 6.0
    return s.select("stop", "day", F.col("records").cast("long"), wma.alias("wma3"))


def change_arrival_latency(changes: DataFrame) -> DataFrame:
    """Per stop and arrival day: latency percentiles, maximum and count of day-late records."""
    d = decoded_changes(changes)
    t = parse_event_time_ms(F.col("event_text"))
    d = d.where(is_known(F.col("status")) & (F.col("event_text") != SENTINEL_TIME) & t.isNotNull())
    d = d.select(stop_of(F.col("status")).alias("stop"), F.to_date("arrival_ts").alias("day"),
                 ((F.unix_micros("arrival_ts") - F.unix_micros(t)) / 1e6).alias("latency"))
    base = d.groupBy("stop", "day").agg(F.count(F.lit(1)).alias("n"), F.max("latency").alias("max"),
                                        F.count_if(F.col("latency") > 86_400).alias("late_1d"))
    q = S.exact_quantiles(d, ["stop", "day"], "latency", {"p50": 0.5, "p95": 0.95}).drop("n")
    return base.join(q, ["stop", "day"]).select("stop", "day", "n", "p50", "p95", "max", "late_1d")


# --------------------------------------------------------------------------- sequence checks

def stream_sequence_checks(changes: DataFrame, feed: DataFrame) -> DataFrame:
    """Per order: unique, arrival-ordered sequence numbers; per file: a gapless line run."""
    d = decode_changes(changes).where(F.col("FK_OrderNo").isNotNull())
    d = d.withColumn("_b", F.floor(F.col("seq_nbr") / 1_000_000).cast("long"))
    d = O.carry_last(d, ["FK_OrderNo"], "_b", [F.col("seq_nbr"), F.unix_micros("arrival_ts")],
                     F.unix_micros("arrival_ts"), "_prev_t", include_current=False)
    order = d.groupBy(F.col("FK_OrderNo").alias("subject")).agg(
        (F.count(F.lit(1)) == F.count_distinct("seq_nbr")).alias("unique"),
        F.coalesce(F.bool_and(F.col("_prev_t").isNull() | (F.col("_prev_t") <= F.unix_micros("arrival_ts"))),
                   F.lit(True)).alias("monotonic"))
    files = feed.groupBy(F.col("file_path").alias("subject")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("line_no").alias("_d"),
        F.min("line_no").alias("_lo"), F.max("line_no").alias("_hi"))
    files = files.select("subject", (F.col("_n") == F.col("_d")).alias("unique"),
                         ((F.col("_n") == F.col("_d")) & (F.col("_lo") == 1) & (F.col("_hi") == F.col("_n")))
                         .alias("monotonic"))
    return (order.select(F.lit("order").alias("scope"), "subject", "unique", "monotonic")
            .unionByName(files.select(F.lit("file").alias("scope"), "subject", "unique", "monotonic")))

