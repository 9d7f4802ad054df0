"""Histories put together from many feed files: arrivals, versions, statements, outliers and rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.feed import parse_decimal, parse_event_time, parse_weight
from cargolens.operators import ordered as O
from cargolens.operators import tables as T
from cargolens.plans.feed_reports import NET_COLUMNS, file_path_parts, kind_filter, with_kind

WEEK_SECONDS = 7 * O.DAY_SECONDS


def feed_file_registry(notices: DataFrame, feed: DataFrame) -> DataFrame:
    """Each arrived feed file once, with its arrival and its place among files of the same name stamp.

    A file counts as arrived if storage announced its creation or it has rows.
    """
    ours = F.col("file_path").endswith(".csv000")
    seen = notices.where(ours & F.col("event_name").startswith("ObjectCreated:")).groupBy("file_path").agg(
        F.min("notified_at").alias("arrived_at"), F.max("notified_at").alias("last_upload_at"))
    filled = feed.where(ours).groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    files = seen.join(filled, "file_path", "full").fillna(0, subset=["rows"])
    files = files.join(file_path_parts(files).select("file_path", "stamp"), "file_path")
    # Files without a stamp get no place; each is a group of its own, so they spread over all tasks.
    group = Window.partitionBy(F.coalesce("stamp", "file_path")).orderBy(F.col("arrived_at").asc_nulls_last(), "file_path")
    return files.select("file_path", "stamp", "arrived_at", "last_upload_at", "rows",
                        F.when(F.col("stamp").isNotNull(), F.row_number().over(group)).cast("long").alias("arrival_no"))


def shipment_versions(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Each shipment's states as versions with the time from and to which they held.

    A NEW row opens a version if it differs from the row before it; of rows at
    the same time the last one counts.
    """
    rows = (kind_filter(feed, ["shipment-info"], stage).where((F.col("record_type") == "NEW") & F.col("file_nbr").isNotNull())
            .withColumn("valid_from", parse_event_time(F.col("event_date"))).where(F.col("valid_from").isNotNull()))
    return _versions(rows, ["file_nbr"], F.struct(*NET_COLUMNS))


def _versions(rows: DataFrame, by: list[str], state: Column) -> DataFrame:
    """The states of each key as numbered versions; ``rows`` have ``valid_from`` and their place in the feed."""
    states = rows.groupBy(*by, "valid_from").agg(F.max_by(state, F.struct("file_path", "line_no")).alias("state"))
    states = states.withColumn("_b", O.time_bucket(F.col("valid_from"), WEEK_SECONDS))
    at = F.unix_micros("valid_from")
    states = O.carry_last(states, by, "_b", [at], F.col("state"), "_before", include_current=False)
    opened = states.where(~F.col("state").eqNullSafe(F.col("_before"))).drop("_before")
    opened = O.row_positions(opened, by, "_b", [at], "_p").withColumn("_b", -F.col("_b"))
    opened = O.carry_last(opened, by, "_b", [-at], F.col("valid_from"), "valid_to", include_current=False)
    return opened.select(*by, (F.col("_p") + 1).alias("version"), "valid_from", "valid_to", "state.*")


def invoice_basis_history(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Which version of its shipment applied while each invoiced amount stood.

    ``unrevised`` marks times in which the shipment had changed after the amount was set.
    """
    rows = kind_filter(feed, ["customer-invoices"], stage).where(
        (F.col("record_type") == "NEW") & F.col("file_nbr").isNotNull() & F.col("invoice_nbr").isNotNull())
    rows = rows.withColumn("valid_from", parse_event_time(F.col("event_date"))).where(F.col("valid_from").isNotNull())
    amounts = _versions(rows, ["file_nbr", "invoice_nbr"], F.struct(
        parse_decimal(F.col("invoice_total")).alias("total"), F.upper(F.trim(F.coalesce("currency", F.lit("")))).alias("currency")))
    amounts = amounts.select("file_nbr", "invoice_nbr", "total", "currency", F.col("valid_from").alias("set_at"),
                             F.col("valid_to").alias("replaced_at"))
    both = O.overlap_join(amounts, shipment_versions(feed, stage).select("file_nbr", "version", "valid_from", "valid_to"), ["file_nbr"],
                          ("set_at", "replaced_at"), ("valid_from", "valid_to"), bucket_seconds=WEEK_SECONDS)
    return both.select("file_nbr", "invoice_nbr", F.greatest("set_at", "valid_from").alias("from_time"),
                       F.least("replaced_at", "valid_to").alias("to_time"), "total", "currency", "version",
                       (F.col("valid_from") > F.col("set_at")).alias("unrevised"))


def invoice_audit_sample(feed: DataFrame, fraction: float = 0.05, seed: int = 0, stage: str = "prod") -> DataFrame:
    """Invoices drawn for an audit, a share of each currency's, larger totals being more likely."""
    invoices = dated_invoices(feed, stage).where(F.col("total") > 0)
    drawn = T.weighted_sample(invoices, ["currency"], "total", fraction, seed, ["bill_to_nbr", "invoice_nbr"])
    return drawn.select("bill_to_nbr", "invoice_nbr", "currency", "total", "file_path", "line_no")


#: What a diff row says of its shipment, besides its id, type and time.
CHAIN_COLUMNS = ["bill_to_nbr", "source_system", "order_status", "house_bill", "shipper_name", "consignee_name", "origin_city", "dest_city",
                 "pieces", "weight_lb", "service_level", "eta_date", "invoice_nbr", "invoice_total", "currency", "remarks"]


def feed_continuity(feed: DataFrame, registry: DataFrame, stage: str = "prod") -> DataFrame:
    """Whether each file's OLD rows are what the file before it left behind; ``broken_fields`` differ where one was lost or misordered.

    Files follow each other by arrival. A shipment's first OLD row in a file is compared with its last NEW row in the
    nearest earlier file of the same kind that has one.
    """
    rows = with_kind(feed, stage).where(F.col("kind").isNotNull() & F.col("file_nbr").isNotNull() & F.col("record_type").isin("OLD", "NEW"))
    is_new, state = F.col("record_type") == "NEW", F.struct(*CHAIN_COLUMNS)
    # Within a file the OLD row is compared before the NEW one counts.
    rows = rows.groupBy("kind", "file_path", "file_nbr", is_new.alias("_new")).agg(
        F.max_by(state, F.when(is_new, F.col("line_no")).otherwise(-F.col("line_no"))).alias("_state"))
    rows = rows.join(registry.select("file_path", "arrived_at"), "file_path", "left")
    at = O.time_key(F.col("arrived_at"), nulls_first=False)
    rows = rows.withColumn("_b", O.time_bucket(F.col("arrived_at"), WEEK_SECONDS, nulls_first=False))
    rows = O.carry_last(rows, ["kind", "file_nbr"], "_b", [at, F.col("file_path"), F.col("_new")],
                        F.when(F.col("_new"), F.struct("file_path", "_state")), "_left", include_current=False)
    broken = F.array_compact(F.array(*[F.when(~F.col(f"_state.{c}").eqNullSafe(F.col(f"_left._state.{c}")), F.lit(c))
                                       for c in sorted(CHAIN_COLUMNS)]))
    return rows.where(~F.col("_new") & F.col("_left").isNotNull()).select(
        "file_path", "file_nbr", F.col("_left.file_path").alias("earlier_file"), broken.alias("broken_fields"))


def dated_invoices(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """The last row of every invoice that names a customer, a number and a time, with its total and currency."""
    rows = kind_filter(feed, ["customer-invoices"], stage).where(
        (F.col("record_type") == "NEW") & (F.length("bill_to_nbr") > 0) & F.col("invoice_nbr").isNotNull())
    rows = rows.select(
        "bill_to_nbr", "invoice_nbr", parse_event_time(F.col("event_date")).alias("event_time"), "file_path", "line_no",
        F.upper(F.trim(F.coalesce("currency", F.lit("")))).alias("currency"),
        parse_decimal(F.col("invoice_total")).alias("total")).where(F.col("event_time").isNotNull())
    place = F.struct("event_time", "file_path", "line_no")
    return rows.groupBy("bill_to_nbr", "invoice_nbr").agg(F.max_by(F.struct(
        "event_time", "file_path", "line_no", "currency", "total"), place).alias("r")).select("bill_to_nbr", "invoice_nbr", "r.*")


def weekly_statements(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Invoices, amount and running total per customer, currency and week ending Sunday, quiet weeks included."""
    keys, sunday = ["bill_to_nbr", "currency"], 3  # 1970-01-04
    out = T.resample_every(dated_invoices(feed, stage), F.unix_date(F.to_date("event_time")), 7, {
        "invoices": F.count(F.lit(1)), "amount": F.sum("total")}, "_end", keys, origin=sunday, closed="right", label="right")
    out = out.withColumn("week_end", F.date_from_unix_date(F.col("_end").cast("int"))).fillna(0, subset=["invoices", "amount"])
    upto = Window.partitionBy(*keys).orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(*keys, "week_end", "invoices", F.col("amount").cast("decimal(28,2)"),
                      F.sum("amount").over(upto).cast("decimal(28,2)").alias("running_total"))


def invoice_outliers(feed: DataFrame, around: int = 3, factor: float = 2.0, stage: str = "prod") -> DataFrame:
    """Invoices whose total is far from the median of the customer's invoices just before and after."""
    rows = dated_invoices(feed, stage).where(F.col("total").isNotNull())
    rows = rows.withColumn("_b", O.time_bucket(F.col("event_time"), WEEK_SECONDS))
    rows = O.rolling_rows(rows, ["bill_to_nbr", "currency"], "_b", [F.unix_micros("event_time"), F.col("file_path"), F.col("line_no")],
                          around + 1, {"_near": F.collect_list("total")}, after=around)
    near, n = F.array_sort("_near"), F.size("_near")
    middle = [F.element_at(near, F.floor((n + i) / 2).cast("int")).cast("double") for i in (1, 2)]
    rows = rows.withColumn("typical", F.when(n > around, (middle[0] + middle[1]) / 2))
    rows = rows.withColumn("ratio", F.try_divide(F.col("total").cast("double"), F.col("typical")))
    far = (F.col("ratio") > factor) | (F.col("ratio") < 1 / factor)
    return rows.select("file_path", "line_no", "bill_to_nbr", "currency", "invoice_nbr", "total", "typical", "ratio",
                       F.coalesce(far, F.lit(False)).alias("outlier"))


def invoice_weight_rates(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """What each invoice charges per pound, by the shipment's weight at that time.

    Between two dated readings the weight is taken as changing evenly; after
    the last one it stays, and before the first one it is unknown.
    """
    new = feed.where(F.col("record_type") == "NEW").withColumn("event_time", parse_event_time(F.col("event_date")))
    readings = (kind_filter(new, ["shipment-info"], stage).withColumn("w", parse_weight(F.col("weight_lb")))
                .where(F.col("file_nbr").isNotNull() & F.col("event_time").isNotNull() & F.col("w").isNotNull())
                .groupBy("file_nbr", F.col("event_time").alias("at")).agg(F.avg("w").alias("w")))
    invoices = kind_filter(new, ["customer-invoices"], stage).select(
        "file_path", "line_no", "file_nbr", "event_time", parse_decimal(F.col("invoice_total")).alias("total"))
    out = O.asof_join(invoices, readings, ["file_nbr"], "event_time", "at", ["at", "w"], "backward", prefix="last_")
    out = O.asof_join(out, readings, ["file_nbr"], "event_time", "at", ["at", "w"], "forward", prefix="next_")
    out = out.unionByName(invoices.where(F.col("event_time").isNull()), allowMissingColumns=True)
    us = {c: F.unix_micros(c) for c in ("event_time", "last_at", "next_at")}
    exact = F.col("last_at") == F.col("event_time")
    between = F.col("last_w") + (F.col("next_w") - F.col("last_w")) * (us["event_time"] - us["last_at"]) / (
        us["next_at"] - us["last_at"])
    weight = F.when(exact | F.col("next_at").isNull(), F.col("last_w")).when(F.col("last_at").isNotNull(), between)
    out = out.withColumn("weight_at", weight)
    return out.select("file_path", "line_no", "file_nbr", "event_time", "total", "weight_at",
                      (F.col("weight_at").isNotNull() & ~F.coalesce(exact, F.lit(False))).alias("estimated"),
                      F.try_divide(F.col("total").cast("double"), F.col("weight_at")).alias("rate"))
