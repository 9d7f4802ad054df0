"""Reports and table operations over the feed rows.

These jobs work on the feed table (``feed_rows``): one row per line of a
diff file, all values as exported text, with ``file_path`` and ``line_no``.
Helpers turn the text into values (times, weights, amounts) with the same
rules everywhere, so every report agrees on what a parseable value is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.feed import (
    FEED_COLUMNS, KIND_COLUMNS, VALUE_COLUMNS, event_type_of_kind, feed_kind, file_date, file_stamp, file_topic,
    is_blank, kind_of_topic, parse_decimal, parse_event_time, parse_pieces, parse_weight,
)
from cargolens.functions.status import STOP1_CODES, STOP2_CODES, stop_of
from cargolens.operators import ordered as O
from cargolens.operators import stats as S
from cargolens.operators import tables as T


def with_kind(feed: DataFrame, stage: str = "prod") -> DataFrame:
    return feed.withColumn("kind", feed_kind(F.col("file_path"), stage))


def kind_filter(feed: DataFrame, kinds: list[str], stage: str = "prod") -> DataFrame:
    return feed.where(feed_kind(F.col("file_path"), stage).isin(kinds))


# --------------------------------------------------------------------------- files

def classify_feed(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """One row per file: topic, kind, event type and row counts."""
    per_file = feed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("record_type") == "NEW").alias("new_rows"),
        F.count_if(F.col("record_type") == "OLD").alias("old_rows"))
    topic = file_topic(F.col("file_path"), stage)
    kind = kind_of_topic(topic)
    return per_file.select("file_path", topic.alias("topic"), kind.alias("kind"),
                           event_type_of_kind(kind).alias("event_type"), "rows", "new_rows", "old_rows")


def file_path_parts(feed: DataFrame) -> DataFrame:
    """Folder, name, stage, kind, stamp, part and sequence of every file name."""
    files = feed.select("file_path").distinct()
    p = F.col("file_path")
    has_slash = p.contains("/")
    name = F.substring_index(p, "/", -1)
    folder = F.when(has_slash, F.expr(
        "substring(file_path, 1, length(file_path) - length(substring_index(file_path, '/', -1)) - 1)"))
    suffix = "-diff.csv000"
    stem = F.expr(f"substring(_name, 1, length(_name) - {len(suffix)})")
    pieces = F.split(F.col("_stem"), "-")
    ok = F.col("_name").endswith(suffix) & (F.size(pieces) >= 5)
    n = F.size(pieces)
    out = files.withColumn("_name", name).withColumn("_stem", stem)
    return out.select(
        "file_path", folder.alias("folder"), F.col("_name").alias("name"),
        F.when(ok, pieces[0]).alias("stage"),
        F.when(ok, F.array_join(F.slice(pieces, 2, n - 4), "-")).alias("kind"),
        F.when(ok, F.element_at(pieces, -3)).alias("stamp"),
        F.when(ok, F.element_at(pieces, -2)).alias("part_tag"),
        F.when(ok, F.element_at(pieces, -1)).alias("seq"))


# --------------------------------------------------------------------------- validation

def quality_reasons(feed: DataFrame, customers: DataFrame, stage: str = "prod") -> DataFrame:
    """Every feed row with the first rule it fails (or 'accepted')."""
    pairs = (customers.where(F.col("cust_nbr").isNotNull() & F.col("source_system").isNotNull())
             .select(F.col("cust_nbr").alias("_cn"), F.col("source_system").alias("_cs")).distinct()
             .withColumn("_known", F.lit(True)))
    rows = with_kind(feed, stage).join(pairs, (F.col("bill_to_nbr") == F.col("_cn"))
                                       & (F.col("source_system") == F.col("_cs")), "left")
    reason = (F.when(F.col("kind").isNull(), F.lit("unclassified"))
              .when(F.col("bill_to_nbr").isNull() | (F.col("bill_to_nbr") == ""), F.lit("no_bill_to"))
              .when((F.col("kind") == "shipment-milestone") & (F.col("source_system") == "EE"),
                    F.lit("excluded_source"))
              .when(~F.coalesce(F.col("record_type").isin("OLD", "NEW"), F.lit(False)), F.lit("bad_record_type"))
              .when(F.col("_known").isNull(), F.lit("no_customer"))
              .otherwise(F.lit("accepted")))
    return rows.withColumn("reason", reason).drop("_cn", "_cs", "_known")


def quarantine_rows(feed: DataFrame, customers: DataFrame, stage: str = "prod") -> DataFrame:
    """Rows a message job drops, with the reason."""
    return quality_reasons(feed, customers, stage).where(F.col("reason") != "accepted")


def feed_quality_report(feed: DataFrame, customers: DataFrame, stage: str = "prod") -> DataFrame:
    """Per file: rows dropped under each rule, accepted rows and repeated ids."""
    q = quality_reasons(feed, customers, stage)
    reasons = ["no_bill_to", "excluded_source", "bad_record_type", "no_customer", "unclassified", "accepted"]
    counts = q.groupBy("file_path").agg(*[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    # An accepted row repeats an id if any earlier row of the file, dropped or not, has it under the same record type.
    accepted = F.col("reason") == "accepted"
    dup = (q.where(F.col("kind").isin("shipment-info", "customer-invoices")).groupBy("file_path", "record_type", "id")
           .agg((F.count_if(accepted) - F.min_by(accepted, "line_no").cast("int")).alias("_n"))
           .groupBy("file_path").agg(F.sum("_n").alias("repeated_ids")))
    out = counts.join(dup, "file_path", "left")
    return out.select("file_path", *[F.col(r).cast("long").alias(r) for r in reasons],
                      F.coalesce(F.col("repeated_ids"), F.lit(0)).cast("long").alias("repeated_ids"))


def missing_value_report(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Null, empty and blank cells per file kind and column (one pass, then unpivot)."""
    rows = with_kind(feed, stage)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in VALUE_COLUMNS:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.count_if(F.col(c) == "").alias(f"{c}__empties"),
                 F.count_if(is_blank(F.col(c))).alias(f"{c}__blanks")]
    wide = rows.groupBy("kind").agg(*aggs)
    stacked = wide.select("kind", "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                 F.col(f"{c}__empties").alias("empties"), F.col(f"{c}__blanks").alias("blanks"))
        for c in VALUE_COLUMNS])).alias("s"))
    return stacked.select("kind", "s.column_name", "rows", "s.nulls", "s.empties", "s.blanks",
                          (F.col("rows") - F.col("s.nulls") - F.col("s.empties") - F.col("s.blanks")).alias("filled"))


def late_feed_rows(feed: DataFrame, days: int = 7) -> DataFrame:
    """Rows whose event happened more than ``days`` days before the file was written."""
    rows = feed.select("file_path", "line_no", "file_nbr", "record_type",
                       parse_event_time(F.col("event_date")).alias("event_time"),
                       file_stamp(F.col("file_path")).alias("file_time"))
    lag_us = F.unix_micros("file_time") - F.unix_micros("event_time")
    return (rows.where(F.col("file_time").isNotNull() & F.col("event_time").isNotNull()
                       & (lag_us > F.lit(days * 86_400 * 1_000_000)))
            .withColumn("lag_hours", F.floor(lag_us / F.lit(3_600_000_000)).cast("long")))


# --------------------------------------------------------------------------- typed values

def recode_statuses(feed: DataFrame, low: float = 1.0, high: float = 20_000.0, stage: str = "prod") -> DataFrame:
    """Milestone rows: stop of the status, parsed weight and weight clipped to [low, high]."""
    rows = kind_filter(feed, ["shipment-milestone"], stage)
    w = parse_weight(F.col("weight_lb"))
    clipped = F.when(w.isNotNull(), F.least(F.greatest(w, F.lit(low)), F.lit(high)))
    return rows.select("file_path", "line_no", "order_status", stop_of(F.col("order_status")).alias("stop"),
                       w.alias("weight"), clipped.alias("weight_clipped"))


def coerce_feed_types(feed: DataFrame) -> DataFrame:
    """Typed event time, pieces, weight and invoice total, with a count of failed cells."""
    ev = parse_event_time(F.col("event_date"))
    pieces = parse_pieces(F.col("pieces"))
    weight = parse_weight(F.col("weight_lb"))
    total = parse_decimal(F.col("invoice_total"), 18, 2)

    def bad(src: str, val: Column) -> Column:
        return F.when(F.col(src).isNotNull() & (F.col(src) != "") & val.isNull(), 1).otherwise(0)
    return feed.select("file_path", "line_no", ev.alias("event_time"), pieces.alias("pieces_n"),
                       weight.alias("weight"), total.alias("total"),
                       (bad("event_date", ev) + bad("pieces", pieces) + bad("weight_lb", weight)
                        + bad("invoice_total", total)).cast("int").alias("bad_fields"))


def invoice_amounts(feed: DataFrame, tax_rate: str = "0.0825", stage: str = "prod") -> DataFrame:
    """Invoice totals as decimals with half-even rounding and null-aware flags."""
    rows = kind_filter(feed, ["customer-invoices"], stage)
    total = parse_decimal(F.col("invoice_total"), 18, 4)
    usd = F.when(F.col("currency").isNotNull(), F.upper(F.trim(F.col("currency"))) == "USD")
    t = F.col("total")
    return rows.select("file_path", "line_no", total.alias("total"), "currency").select(
        "file_path", "line_no", "total",
        F.bround(t, 0).cast("decimal(18,0)").alias("dollars"),
        F.pmod(F.bround(t * 100, 0).cast("decimal(38,0)"), F.lit(100)).cast("int").alias("cents"),
        F.bround(t * F.lit(tax_rate).cast("decimal(10,4)"), 2).cast("decimal(18,2)").alias("tax"),
        usd.alias("usd"), (usd & (t > 1000)).alias("big_usd"))


def invoice_number_extract(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Shipment part and revision of 'INV-<digits>-<digits>' numbers; digits in remarks masked."""
    rows = kind_filter(feed, ["customer-invoices"], stage)
    pat = r"^INV-([0-9]+)-([0-9]+)$"
    ok = F.col("invoice_nbr").rlike(pat)
    return rows.select("file_path", "line_no",
                       F.when(ok, F.regexp_extract("invoice_nbr", pat, 1)).alias("ship_part"),
                       F.when(ok, F.regexp_extract("invoice_nbr", pat, 2).try_cast("int")).alias("revision"),
                       F.regexp_replace("remarks", "[0-9]", "#").alias("remarks_masked"))


def remark_keyword_match(feed: DataFrame) -> DataFrame:
    """Hold mentions (case-insensitive), first 'damaged' position and leading quote."""
    rows = feed.where(F.col("remarks").isNotNull())
    r = F.col("remarks")
    return rows.select("file_path", "line_no",
                       F.lower(r).contains("hold").alias("has_hold"),
                       F.regexp_count(r, F.lit("(?i)hold")).cast("int").alias("hold_count"),
                       (F.instr(r, "damaged") - 1).cast("int").alias("damage_pos"),
                       r.startswith('"').alias("starts_quote"))


def remark_tokens(feed: DataFrame) -> DataFrame:
    """One row per white-space separated word of each remark; no words give one null row."""
    rows = feed.where(F.col("remarks").isNotNull())
    words = F.regexp_extract_all(F.col("remarks"), F.lit(r"(?U)\S+"), 0)
    ex = rows.select("file_path", "line_no", F.posexplode_outer(words).alias("_p", "word"))
    return ex.select("file_path", "line_no", (F.col("_p") + 1).cast("int").alias("position"), "word")


def feed_row_fingerprint(feed: DataFrame) -> DataFrame:
    """SHA-256 of the row's values (null-aware) and how often that content repeats."""
    parts = [F.when(F.col(c).isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col(c))) for c in VALUE_COLUMNS]
    fp = feed.select("file_path", "line_no", F.sha2(F.concat_ws("\u001f", *parts), 256).alias("fingerprint"))
    copies = fp.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    return fp.join(copies, "fingerprint").select("file_path", "line_no", "fingerprint", "copies")


# --------------------------------------------------------------------------- samples and keys

def sample_files(feed: DataFrame, fraction: float = 0.1, seed: int = 42, stage: str = "prod") -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    The draw is a hash of the row's identity and the seed, so the sample does
    not depend on partitioning or on the order rows are read in.
    """
    rows = with_kind(feed, stage)
    u = (F.xxhash64(F.col("file_path"), F.col("line_no"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    # Copies of a row share its identity and so its draw; they are dropped
    # after sampling, which shuffles only the sample, not the table.
    picked = rows.where(u < fraction).select("file_path", "line_no", "kind", "file_nbr")
    return picked.dropDuplicates(["file_path", "line_no"])


def customer_match_outer(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Full outer join of feed bill-to keys and the customer map; null keys match null keys."""
    left = feed.select(F.col("bill_to_nbr").alias("_lb"), F.col("source_system").alias("_ls")).distinct() \
        .withColumn("_l", F.lit(True))
    right = customers.select(F.col("cust_nbr").alias("_rb"), F.col("source_system").alias("_rs"), "id") \
        .withColumn("_r", F.lit(True))
    j = left.join(right, F.col("_lb").eqNullSafe(F.col("_rb")) & F.col("_ls").eqNullSafe(F.col("_rs")), "full")
    side = F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "left_only").otherwise("right_only")
    return j.select(F.when(F.col("_l").isNotNull(), F.col("_lb")).otherwise(F.col("_rb")).alias("bill_to_nbr"),
                    F.when(F.col("_l").isNotNull(), F.col("_ls")).otherwise(F.col("_rs")).alias("source_system"),
                    "id", side.alias("side"))


def audited_customer_join(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Per key pair: feed rows, map rows, match marker and whether many-to-one holds."""
    f = (feed.where(F.col("bill_to_nbr").isNotNull() & F.col("source_system").isNotNull())
         .select(F.col("bill_to_nbr").alias("cust_nbr"), "source_system", F.lit(1).alias("_f"), F.lit(0).alias("_m")))
    m = (customers.where(F.col("cust_nbr").isNotNull() & F.col("source_system").isNotNull())
         .select("cust_nbr", "source_system", F.lit(0).alias("_f"), F.lit(1).alias("_m")))
    g = f.unionByName(m).groupBy("cust_nbr", "source_system").agg(
        F.sum("_f").cast("long").alias("feed_rows"), F.sum("_m").cast("long").alias("map_rows"))
    marker = (F.when((F.col("feed_rows") > 0) & (F.col("map_rows") > 0), "both")
              .when(F.col("feed_rows") > 0, "left_only").otherwise("right_only"))
    return g.select("cust_nbr", "source_system", "feed_rows", "map_rows", marker.alias("marker"),
                    (F.col("map_rows") <= 1).alias("many_to_one_ok"))


# --------------------------------------------------------------------------- aggregates

def customer_feed_summary(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Per bill-to customer and kind: rows, shipments, weights and event time range."""
    rows = with_kind(feed, stage).where(F.col("bill_to_nbr").isNotNull() & F.col("kind").isNotNull())
    w = parse_weight(F.col("weight_lb"))
    t = parse_event_time(F.col("event_date"))
    return rows.groupBy("bill_to_nbr", "kind").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_nbr").alias("shipments"),
        F.coalesce(F.sum(w), F.lit(0.0)).alias("weight_sum"), F.min(w).alias("weight_min"),
        F.max(w).alias("weight_max"), F.bool_and(w.isNotNull()).alias("all_weighted"),
        F.min(t).alias("first_event"), F.max(t).alias("last_event"))


def customer_distinct_counts(feed: DataFrame) -> DataFrame:
    """Distinct shipments, files and statuses per bill-to customer (null group kept)."""
    out = feed.groupBy("bill_to_nbr").agg(
        F.count_distinct("file_nbr").alias("shipments"), F.count_distinct("file_path").alias("files"),
        F.count_distinct("order_status").alias("statuses"),
        F.max(F.col("order_status").isNull().cast("int")).alias("_has_null"))
    return out.select("bill_to_nbr", "shipments", "files", "statuses",
                      (F.col("statuses") + F.col("_has_null")).cast("long").alias("statuses_with_null"))


def busy_shipments(feed: DataFrame, min_new: int = 3) -> DataFrame:
    """Rows of shipments with at least ``min_new`` NEW rows in one file, with their share of the file."""
    rows = feed.where(F.col("file_nbr").isNotNull())
    groups = rows.groupBy("file_path", "file_nbr").agg(
        F.count_if(F.col("record_type") == "NEW").alias("new_rows"), F.count(F.lit(1)).alias("group_rows"))
    files = feed.groupBy("file_path").agg(F.count(F.lit(1)).alias("_file_rows"))
    keep = groups.where(F.col("new_rows") >= min_new).join(files, "file_path")
    return (rows.select("file_path", "line_no", "file_nbr").join(keep, ["file_path", "file_nbr"])
            .select("file_path", "line_no", "file_nbr", "new_rows", "group_rows",
                    (F.col("group_rows") / F.col("_file_rows")).alias("file_share")))


def customer_volume_rank(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Rank customers by row count within each kind: average, min, dense and first ranks.

    Ranks follow from the histogram of row counts per kind (how many
    customers have each count), which is small, so no step sorts all
    customers of a kind in one task. Ties are ordered by customer number,
    from the customers' positions in one range-partitioned order.
    """
    rows = with_kind(feed, stage).where(F.col("kind").isNotNull() & (F.length("bill_to_nbr") > 0))
    g = rows.groupBy("kind", "bill_to_nbr").agg(F.count(F.lit(1)).alias("rows"))
    hist = g.groupBy("kind", "rows").agg(F.count(F.lit(1)).alias("_ties"))
    above = Window.partitionBy("kind").orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select("kind", "rows", "_ties",
                       (F.coalesce(F.sum("_ties").over(above), F.lit(0)) + 1).alias("rank_min"),
                       F.row_number().over(Window.partitionBy("kind").orderBy(F.col("rows").desc())).alias("rank_dense"),
                       F.sum("_ties").over(Window.partitionBy("kind")).alias("_n"),
                       F.sum("_ties").over(Window.orderBy("kind", "rows").rowsBetween(Window.unboundedPreceding, 0))
                       .alias("_upto"))
    out = O.global_positions(g, [F.col("kind"), F.col("rows"), F.col("bill_to_nbr")], "_pos").join(hist, ["kind", "rows"])
    out = out.withColumn("_tie_pos", F.col("_pos") - 1 - (F.col("_upto") - F.col("_ties")))
    avg = F.col("rank_min") + (F.col("_ties") - 1) / 2.0
    return out.select("kind", "bill_to_nbr", "rows", avg.alias("rank_avg"), F.col("rank_min").cast("long"),
                      F.col("rank_dense").cast("long"), (F.col("rank_min") + F.col("_tie_pos")).cast("long")
                      .alias("rank_first"), (avg / F.col("_n")).alias("pct"))


def top_shipments(feed: DataFrame, k: int = 10) -> DataFrame:
    """Shipments whose row-count rank (ties share the lowest rank) is at most ``k``.

    Spark limits a rank filter per partition before the final ordering, so
    only the local top-k (with ties) of each partition is brought together.
    """
    g = feed.where(F.col("file_nbr").isNotNull()).groupBy("file_nbr").agg(F.count(F.lit(1)).alias("rows"))
    ranked = g.withColumn("rank", F.rank().over(Window.orderBy(F.col("rows").desc())))
    return ranked.where(F.col("rank") <= k).select("file_nbr", "rows", F.col("rank").cast("int"))


def service_kind_crosstab(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Counts of service level by kind, and each count's share of its kind."""
    rows = with_kind(feed, stage).where(F.col("service_level").isNotNull() & F.col("kind").isNotNull())
    g = rows.groupBy("service_level", "kind").agg(F.count(F.lit(1)).alias("n"))
    return g.withColumn("share_of_kind", F.col("n") / F.sum("n").over(Window.partitionBy("kind")))


def status_pivot(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Milestone rows per bill-to customer by stop, with row totals and an 'All' margin row."""
    rows = kind_filter(feed, ["shipment-milestone"], stage).where(F.col("bill_to_nbr").isNotNull())
    st = F.col("order_status")
    aggs = [F.count_if(st.isin(STOP1_CODES)).alias("stop1"), F.count_if(st.isin(STOP2_CODES)).alias("stop2"),
            F.count_if(~F.coalesce(st.isin(STOP1_CODES + STOP2_CODES), F.lit(False))).alias("other"),
            F.count(F.lit(1)).alias("total")]
    per = rows.groupBy("bill_to_nbr").agg(*aggs)
    margin = rows.agg(*aggs).select(F.lit("All").alias("bill_to_nbr"), "stop1", "stop2", "other", "total")
    return per.unionByName(margin)


def service_one_hot(feed: DataFrame, categories: tuple[str, ...] = ("ND", "2D", "EC", "GR", "LTL"),
                    stage: str = "prod") -> DataFrame:
    """Indicator column per service level category for shipment rows."""
    rows = kind_filter(feed, ["shipment-info"], stage)
    return rows.select("file_path", "line_no", *[
        F.coalesce((F.col("service_level") == c).cast("int"), F.lit(0)).alias(f"svc_{c}") for c in categories])


def weight_bins(feed: DataFrame, edges: tuple[float, ...] = (0, 100, 500, 1000, 5000), stage: str = "prod") -> DataFrame:
    """Right-closed fixed bins and quartile bins of shipment weights."""
    rows = kind_filter(feed, ["shipment-info"], stage).select(
        "file_path", "line_no", parse_weight(F.col("weight_lb")).alias("weight")).where(F.col("weight").isNotNull())
    w = F.col("weight")
    fixed = F.lit(len(edges))
    for i in range(len(edges) - 1, -1, -1):
        fixed = F.when(w <= edges[i], F.lit(i)).otherwise(fixed)
    q = S.exact_quantiles(rows, [], "weight", {"a": 0.25, "b": 0.5, "c": 0.75}).select(F.struct("a", "b", "c")).scalar()
    quart = F.when(w <= q["a"], 1).when(w <= q["b"], 2).when(w <= q["c"], 3).otherwise(4)
    return rows.select("file_path", "line_no", "weight", fixed.cast("int").alias("fixed_bin"),
                       quart.cast("int").alias("quartile_bin"))


def feed_long_form(feed: DataFrame) -> DataFrame:
    """One row per non-null cell: file, line, column name and value."""
    long = feed.unpivot(["file_path", "line_no"], VALUE_COLUMNS, "column_name", "value")
    return long.where(F.col("value").isNotNull())


def feed_wide_form(long: DataFrame) -> DataFrame:
    """Inverse of :func:`feed_long_form`: pivot the cells back to feed rows."""
    wide = long.groupBy("file_path", "line_no").pivot("column_name", VALUE_COLUMNS).agg(F.first("value"))
    return wide.select(*FEED_COLUMNS)


# --------------------------------------------------------------------------- shipment snapshots

SNAPSHOT_COLUMNS = [c for c in KIND_COLUMNS["shipment-info"] if c != "file_nbr"]


def shipment_snapshots(feed: DataFrame, stage: str = "prod") -> tuple[DataFrame, DataFrame]:
    """Previous (last OLD row) and current (last NEW row) state of every shipment."""
    rows = kind_filter(feed, ["shipment-info"], stage).where(F.col("file_nbr").isNotNull())
    key = F.struct("file_path", "line_no")

    def last_of(rt: str) -> DataFrame:
        return (rows.where(F.col("record_type") == rt).groupBy("file_nbr")
                .agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), key).alias("r")).select("file_nbr", "r.*"))
    return last_of("OLD"), last_of("NEW")


def snapshot_diff(previous: DataFrame, current: DataFrame, keys: tuple[str, ...] = ("file_nbr",),
                  ignore: tuple[str, ...] = ("id", "record_type", "event_date")) -> DataFrame:
    """OLD/NEW feed rows for changed, inserted and deleted keys of two snapshots.

    Rows are compared null-safely on every column except ``keys`` and
    ``ignore``. A changed key gives its previous row as OLD and its current
    row as NEW; an inserted key only NEW; a deleted key only OLD.
    """
    cols = [c for c in previous.columns if c not in keys]
    compare = [c for c in cols if c not in ignore]
    p = previous.select(*keys, F.struct(*cols).alias("_p"))
    c = current.select(*keys, F.struct(*cols).alias("_c"))
    j = p.join(c, list(keys), "full")
    same = reduce(lambda a, b: a & b, [F.col(f"_p.{x}").eqNullSafe(F.col(f"_c.{x}")) for x in compare])
    j = j.withColumn("_same", F.col("_p").isNotNull() & F.col("_c").isNotNull() & same)
    old = j.where(F.col("_p").isNotNull() & ~F.col("_same")).select(*keys, "_p.*").withColumn("record_type", F.lit("OLD"))
    new = j.where(F.col("_c").isNotNull() & ~F.col("_same")).select(*keys, "_c.*").withColumn("record_type", F.lit("NEW"))
    return old.unionByName(new)


def shipment_snapshot_diff(feed: DataFrame, stage: str = "prod") -> DataFrame:
    prev, cur = shipment_snapshots(feed, stage)
    out = snapshot_diff(prev, cur)
    return out.select("file_nbr", "record_type", *[c for c in SNAPSHOT_COLUMNS if c != "record_type"])


FILL_COLUMNS = ["bill_to_nbr", "shipper_name", "consignee_name", "origin_city", "dest_city", "pieces",
                "weight_lb", "service_level", "eta_date"]


def filled_new_rows(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Last NEW row of each shipment with null or empty fields filled from its last OLD row."""
    rows = kind_filter(feed, ["shipment-info"], stage).where(F.col("file_nbr").isNotNull())
    key = F.struct("file_path", "line_no")
    last = rows.groupBy("file_nbr").agg(
        F.max_by(F.struct(*FILL_COLUMNS), F.when(F.col("record_type") == "NEW", key)).alias("n"),
        F.max_by(F.struct(*FILL_COLUMNS), F.when(F.col("record_type") == "OLD", key)).alias("o"),
        F.count_if(F.col("record_type") == "NEW").alias("_new"))
    last = last.where(F.col("_new") > 0)
    took = {c: F.col(f"n.{c}").isNull() | (F.col(f"n.{c}") == "") for c in FILL_COLUMNS}
    vals = [F.when(took[c], F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in FILL_COLUMNS]
    filled = reduce(lambda a, b: a + b, [
        (took[c] & ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))).cast("int") for c in FILL_COLUMNS])
    return last.select("file_nbr", *vals, filled.alias("filled_fields"))


NET_COLUMNS = ["bill_to_nbr", "source_system", "shipper_name", "consignee_name", "origin_city", "dest_city",
               "pieces", "weight_lb", "service_level", "eta_date", "remarks"]


def net_shipment_changes(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Per file and shipment: last OLD row against last NEW row, differing cells only."""
    rows = kind_filter(feed, ["shipment-info"], stage)
    g = rows.groupBy("file_path", "file_nbr").agg(
        F.max_by(F.struct(*NET_COLUMNS), F.when(F.col("record_type") == "OLD", F.col("line_no"))).alias("o"),
        F.max_by(F.struct(*NET_COLUMNS), F.when(F.col("record_type") == "NEW", F.col("line_no"))).alias("n"),
        F.count_if(F.col("record_type") == "OLD").alias("_o"), F.count_if(F.col("record_type") == "NEW").alias("_n"))
    g = g.where((F.col("_o") > 0) & (F.col("_n") > 0))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"o.{c}").alias("self"),
                               F.col(f"n.{c}").alias("other")) for c in NET_COLUMNS])
    diffs = F.filter(cells, lambda e: ~e["self"].eqNullSafe(e["other"]))
    return g.select("file_path", "file_nbr", F.explode(diffs).alias("d")).select(
        "file_path", "file_nbr", "d.column_name", "d.self", "d.other")


def baseline_asof(feed: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """For each NEW row, the latest OLD row of the same shipment at or before its time."""
    t = parse_event_time(F.col("event_date"))
    rows = feed.select("file_path", "line_no", "file_nbr", "record_type", t.alias("_t")).where(F.col("_t").isNotNull())
    left = rows.where(F.col("record_type") == "NEW").select("file_path", "line_no", "file_nbr",
                                                            F.col("_t").alias("new_time"))
    right = rows.where((F.col("record_type") == "OLD") & F.col("file_nbr").isNotNull()).select(
        "file_nbr", F.col("file_path").alias("fp"), F.col("line_no").alias("ln"), F.col("_t").alias("time"))
    j = O.asof_join(left, right, ["file_nbr"], "new_time", "time", ["fp", "ln", "time"], "backward",
                    right_tiebreak=["fp", "ln"], bucket_seconds=bucket_seconds, prefix="old_")
    return j.select("file_path", "line_no", "file_nbr", "new_time", F.col("old_fp").alias("old_file_path"),
                    F.col("old_ln").alias("old_line_no"), "old_time")


def status_timeline_merge(feed: DataFrame, bucket_seconds: int = 86_400, stage: str = "prod") -> DataFrame:
    """Each shipment's OLD and NEW statuses on one time line, each side carried forward."""
    t = parse_event_time(F.col("event_date"))
    rows = (kind_filter(feed, ["shipment-milestone"], stage)
            .where(F.col("file_nbr").isNotNull() & F.col("record_type").isin("OLD", "NEW"))
            .withColumn("event_time", t).where(F.col("event_time").isNotNull()))
    key = F.struct("file_path", "line_no")
    at = rows.groupBy("file_nbr", "event_time").agg(
        F.max_by(F.struct("order_status"), F.when(F.col("record_type") == "OLD", key)).alias("_o"),
        F.max_by(F.struct("order_status"), F.when(F.col("record_type") == "NEW", key)).alias("_n"))
    at = at.withColumn("_b", O.time_bucket(F.col("event_time"), bucket_seconds))
    order = [F.unix_micros("event_time")]
    at = O.carry_last(at, ["file_nbr"], "_b", order, F.col("_o"), "_oc")
    at = O.carry_last(at, ["file_nbr"], "_b", order, F.col("_n"), "_nc")
    return at.select("file_nbr", "event_time", F.col("_oc.order_status").alias("old_status"),
                     F.col("_nc.order_status").alias("new_status"))


def weight_interpolation(feed: DataFrame, chunk: int = 50_000, stage: str = "prod") -> DataFrame:
    """Missing weights filled linearly (by position) between known weights of the same shipment."""
    rows = (kind_filter(feed, ["shipment-info", "shipment-milestone"], stage).where(F.col("file_nbr").isNotNull())
            .select("file_path", "line_no", "file_nbr", parse_weight(F.col("weight_lb")).alias("weight")))
    rows = rows.withColumn("_b", F.struct("file_path", F.floor(F.col("line_no") / chunk)))
    order = [F.col("file_path"), F.col("line_no")]
    # One pass gives each row its position and the nearest known weights on
    # both sides, together with the positions where they were seen.
    rows = O.row_positions(rows, ["file_nbr"], "_b", order, "_p")
    known = F.when(F.col("weight").isNotNull(), F.struct(F.col("_p").alias("p"), F.col("weight").alias("w")))
    rows = O.scan_keys(rows, ["file_nbr"], "_b", order, last={"_prev": known}, following={"_next": known})
    interp = F.col("_prev.w") + (F.col("_p") - F.col("_prev.p")) * (F.col("_next.w") - F.col("_prev.w")) / (
        F.col("_next.p") - F.col("_prev.p"))
    filled = F.when(F.col("weight").isNotNull(), F.col("weight")).otherwise(interp)
    return rows.select("file_path", "line_no", "file_nbr", "weight", filled.alias("weight_filled"),
                       (F.col("weight").isNull() & filled.isNotNull()).alias("interpolated"))


def rolling_invoice_mean(feed: DataFrame, n: int = 5, min_periods: int = 3, stage: str = "prod") -> DataFrame:
    """Per customer: mean and max of the last ``n`` invoice totals (null below ``min_periods``)."""
    rows = (kind_filter(feed, ["customer-invoices"], stage)
            .where((F.col("record_type") == "NEW") & F.col("bill_to_nbr").isNotNull())
            .select("file_path", "line_no", "bill_to_nbr", parse_weight(F.col("invoice_total")).alias("total"),
                    parse_event_time(F.col("event_date")).alias("_t"))
            .where(F.col("total").isNotNull()))
    rows = rows.withColumn("_b", O.time_bucket(F.col("_t")))
    order = [O.time_key(F.col("_t")), F.col("file_path"), F.col("line_no")]
    out = O.rolling_rows(rows, ["bill_to_nbr"], "_b", order, n,
                         {"_mean": F.avg("total"), "_max": F.max("total"), "_cnt": F.count("total")})
    ok = F.col("_cnt") >= min_periods
    return out.select("file_path", "line_no", "bill_to_nbr", "total", F.when(ok, F.col("_mean")).alias("mean5"),
                      F.when(ok, F.col("_max")).alias("max5"))


# --------------------------------------------------------------------------- distributions

def _shipment_weights(feed: DataFrame, stage: str) -> DataFrame:
    return kind_filter(feed, ["shipment-info"], stage).select(
        "service_level", parse_weight(F.col("weight_lb")).alias("weight"),
        parse_pieces(F.col("pieces")).alias("pieces"))


def weight_moments(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Variance, deviation, standard error, skew and kurtosis of weights per service level."""
    rows = _shipment_weights(feed, stage).where(F.col("service_level").isNotNull())
    return S.moments(rows, ["service_level"], "weight")


def weight_quantiles(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Exact quartiles (linear) and the nearest-rank median of weights per service level."""
    rows = _shipment_weights(feed, stage).where(F.col("service_level").isNotNull())
    lin = S.exact_quantiles(rows, ["service_level"], "weight", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    near = S.exact_quantiles(rows, ["service_level"], "weight", {"median_nearest": 0.5}, "nearest").drop("n")
    return lin.join(near, "service_level").select("service_level", "n", "q25", "median", "q75", "median_nearest")


def describe_shipments(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """count, mean, std, min, quartiles and max of pieces and weight per kind."""
    rows = with_kind(feed, stage).where(F.col("kind").isin("shipment-info", "shipment-milestone"))
    long = rows.select("kind", F.explode(F.array(
        F.struct(F.lit("pieces").alias("measure"), parse_pieces(F.col("pieces")).cast("double").alias("value")),
        F.struct(F.lit("weight").alias("measure"), parse_weight(F.col("weight_lb")).alias("value")))).alias("m")
    ).select("kind", "m.measure", "m.value").where(F.col("value").isNotNull())
    base = long.groupBy("kind", "measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = S.exact_quantiles(long, ["kind", "measure"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    out = base.join(q, ["kind", "measure"])
    return out.select("kind", "measure", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max")


def pieces_weight_correlation(feed: DataFrame, stage: str = "prod") -> DataFrame:
    """Covariance and Pearson, Spearman and Kendall correlation of pieces and weight."""
    rows = _shipment_weights(feed, stage).where(F.col("service_level").isNotNull())
    return S.correlations(rows.withColumn("pieces", F.col("pieces").cast("double")), ["service_level"],
                          "pieces", "weight")


def ewm_daily_volume(feed: DataFrame, alpha: float = 0.3, stage: str = "prod") -> DataFrame:
    """Adjusted exponentially weighted mean of daily row counts per kind.

    Days without files count as zero; the mean runs over each kind's day
    series with the chunked exponential operator.
    """
    rows = with_kind(feed, stage).where(F.col("kind").isNotNull()).withColumn("day", file_date(F.col("file_path")))
    rows = rows.where(F.col("day").isNotNull())
    counts = rows.groupBy("kind", "day").agg(F.count(F.lit(1)).alias("rows"))
    span = counts.agg(F.struct(F.min("day").alias("a"), F.max("day").alias("b"))).scalar()
    kinds = counts.select("kind").distinct()
    days = kinds.select("kind", F.explode(F.sequence(span["a"], span["b"])).alias("day"))
    series = days.join(counts, ["kind", "day"], "left").fillna(0, subset=["rows"])
    series = series.withColumn("_m", F.date_trunc("month", F.col("day")))
    out = T.ewm_mean(series, ["kind"], "_m", [F.col("day")], "rows", alpha, "ewm")
    return out.select("kind", "day", F.col("rows").cast("long").alias("rows"), "ewm")


# --------------------------------------------------------------------------- ordering

def sorted_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows in shipment, then newest-event-first order, with their global position."""
    t = parse_event_time(F.col("event_date"))
    rows = feed.select("file_path", "line_no", "file_nbr", t.alias("event_time"))
    order = [F.col("file_nbr").asc_nulls_last(), F.col("event_time").desc_nulls_last(),
             F.col("file_path").asc(), F.col("line_no").asc()]
    return O.global_positions(rows, order, "position")


def write_sorted_feed(feed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the feed rows in shipment, then newest-event-first order (range-partitioned files)."""
    t = parse_event_time(F.col("event_date"))
    order = [F.col("file_nbr").asc_nulls_last(), t.desc_nulls_last(), F.col("file_path").asc(), F.col("line_no").asc()]
    feed.repartitionByRange(*order).sortWithinPartitions(*order).write.mode(mode).parquet(path)
