"""How orders move: silence after a change, work per shift, performance per lane, and expected arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.feed import SENTINEL_TIME, parse_event_time_ms
from cargolens.functions.status import is_known
from cargolens.operators import ordered as O
from cargolens.operators import stats as S
from cargolens.operators import tables as T
from cargolens.plans.change_reports import HOUR_US, decoded_changes


def silent_orders(changes: DataFrame, hours: int = 48) -> DataFrame:
    """Changes after which an open order had no other for ``hours`` hours.

    Running counts per order are read off at each change and ``hours`` later;
    their difference is the number of changes in between, however busy the order.
    """
    d = decoded_changes(changes).where(F.col("order_no").isNotNull())
    at, closes = F.unix_micros("arrival_ts"), F.col("status").isin("DEL", "CAN")
    # Per change: itself, then what has arrived by its time, and by the end of the wait. Readings follow changes of equal time.
    points = F.array(*[F.struct(F.lit(kind).alias("kind"), (at + wait * HOUR_US).alias("at"), F.lit(kind > 0).alias("reads"))
                       for kind, wait in ((0, 0), (1, 0), (2, hours))])
    p = d.select("event_id", "order_no", "status", "arrival_ts", closes.alias("closes"), F.explode(points).alias("p"))
    p = p.select("event_id", "order_no", "status", "arrival_ts", "closes", "p.*")
    p = p.withColumn("_b", F.floor(F.col("at") / (24 * HOUR_US)).cast("long"))
    change = F.when(~F.col("reads"), F.lit(1))
    p = O.scan_keys(p, ["order_no"], "_b", [F.col("at"), F.col("reads"), F.col("event_id")], running={
        "seen": ("count", change), "ended": ("count", F.when(~F.col("reads") & F.col("closes"), F.lit(1)))})
    per = p.groupBy("event_id", "order_no").agg(
        F.first("status").alias("status"), F.first("arrival_ts").alias("t"),
        (F.max(F.when(F.col("kind") == 2, F.col("seen"))) - F.max(F.when(F.col("kind") == 1, F.col("seen")))).alias("next_48h"),
        (F.max(F.when(F.col("kind") == 1, F.col("ended"))) > 0).alias("closed"))
    last = changes.agg(F.max(F.unix_micros("arrival_ts"))).scalar()
    return per.select("event_id", "order_no", "status", "next_48h", "closed", (
        (F.col("next_48h") == 0) & ~F.col("closed") & (F.unix_micros("t") + hours * HOUR_US <= last)).alias("silent"))


def shift_workload(changes: DataFrame, zone: str = "America/Chicago", first_end: int = 6, length: int = 12) -> DataFrame:
    """Changes and orders per shift of local wall-clock time, quiet shifts included.

    Shifts end at ``first_end`` o'clock and every ``length`` hours from there.
    """
    width = length * HOUR_US

    def instant(end: Column) -> Column:
        return F.to_utc_timestamp(F.timestamp_micros(end), zone)

    out = T.resample_every(decoded_changes(changes), F.unix_micros(F.from_utc_timestamp("arrival_ts", zone)), width, {
        "changes": F.count(F.lit(1)), "orders": F.count_distinct("order_no")}, "_end", origin=first_end * HOUR_US, closed="right", label="right")
    out = out.fillna(0, subset=["changes", "orders"])
    hours = (F.unix_micros(instant(F.col("_end"))) - F.unix_micros(instant(F.col("_end") - width))) / HOUR_US
    return out.select(instant(F.col("_end")).alias("shift_end"), "changes", "orders", (F.col("changes") / hours).alias("per_hour"))


def _state(parties: DataFrame, column: str) -> DataFrame:
    """Per order: the smallest state that its party rows name."""
    state = F.upper(F.trim(column))
    return parties.where(state != "").groupBy("order_no").agg(F.min(state).alias(column))


def lane_performance(changes: DataFrame, headers: DataFrame, shippers: DataFrame, consignees: DataFrame) -> DataFrame:
    """Per pair of states: orders, deliveries, those on time, and the median hours from first change to delivery."""
    t = parse_event_time_ms(F.col("event_text"))
    d = decoded_changes(changes).where(is_known(F.col("status")) & (F.col("event_text") != SENTINEL_TIME)).withColumn("t", t)
    spans = d.where(F.col("t").isNotNull() & F.col("order_no").isNotNull()).groupBy(F.col("order_no").alias("_o")).agg(
        F.min("t").alias("first"), F.min(F.when(F.col("status") == "DEL", F.col("t"))).alias("delivered_at"))
    eta = F.when(F.col("eta_datetime") != SENTINEL_TIME, parse_event_time_ms(F.col("eta_datetime")))
    orders = (headers.select("order_no", eta.alias("eta")).join(spans, F.col("order_no").cast("string") == F.col("_o"))
              .join(_state(shippers, "ship_state"), "order_no", "left").join(_state(consignees, "con_state"), "order_no", "left")
              .fillna("", subset=["ship_state", "con_state"])
              .withColumn("hours", (F.unix_micros("delivered_at") - F.unix_micros("first")) / HOUR_US))
    lane, done = ["ship_state", "con_state"], F.col("delivered_at").isNotNull()
    per = orders.groupBy(*lane).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(done).alias("delivered"),
        F.count_if(done & F.col("eta").isNotNull()).alias("with_eta"),
        F.count_if(F.col("delivered_at") <= F.col("eta")).alias("on_time"))
    median = S.exact_quantiles(orders, lane, "hours", {"median_hours": 0.5}).drop("n")
    return per.join(median, lane, "left").select(
        *lane, "orders", "delivered", "with_eta", "on_time",
        F.try_divide(F.col("on_time"), F.col("with_eta")).alias("on_time_share"), "median_hours")


def estimated_arrivals(changes: DataFrame, headers: DataFrame) -> DataFrame:
    """When open orders without a promised arrival should be delivered.

    Delivered orders show how long delivery took from each status they had, counted from its latest change. An open
    order gets the median of its present status; without an example it gets no estimate.
    """
    d = decoded_changes(changes).where(F.col("order_no").isNotNull()).withColumn("t", F.when(
        is_known(F.col("status")) & (F.col("event_text") != SENTINEL_TIME), parse_event_time_ms(F.col("event_text"))))
    orders = d.groupBy("order_no").agg(
        F.min(F.when(F.col("status") == "DEL", F.col("t"))).alias("delivered_at"),
        F.max(F.when(F.col("t").isNotNull(), F.struct("t", "seq_nbr", "event_id", "status"))).alias("latest"),
        F.count_if(F.col("status").isin("DEL", "CAN")).alias("closing"))
    done = orders.where(F.col("delivered_at").isNotNull()).select("order_no", "delivered_at")
    took = (d.join(done, "order_no").where(F.col("t") < F.col("delivered_at")).groupBy("order_no", "status")
            .agg(F.min(F.unix_micros("delivered_at") - F.unix_micros("t")).alias("took")))
    typical = S.exact_quantiles(took, ["status"], "took", {"median": 0.5}).select("status", F.col("n").alias("examples"), "median")
    promised = F.when(F.col("eta_datetime") != SENTINEL_TIME, parse_event_time_ms(F.col("eta_datetime")))
    waiting = headers.where(promised.isNull()).select(F.col("order_no").alias("_header"), F.col("order_no").cast("string").alias("order_no"))
    still_open = orders.where((F.col("closing") == 0) & F.col("latest").isNotNull()).select(
        "order_no", "latest.status", F.col("latest.t").alias("status_time"))
    return waiting.join(still_open, "order_no").join(typical, "status", "left").select(
        F.col("_header").alias("order_no"), "status", "status_time", F.coalesce("examples", F.lit(0)).cast("long").alias("examples"),
        (F.col("median") / HOUR_US).alias("typical_hours"),
        F.timestamp_micros(F.unix_micros("status_time") + F.col("median").cast("long")).alias("estimated_arrival"))
