"""Runnable jobs: each reads the tables of a data folder and returns its result.

Every function takes ``(spark, base_dir)``; the folder holds one Parquet
table per name (``<base_dir>/<name>.parquet``). The functions only wire the
tables into the DataFrame functions of :mod:`cargolens.plans` and friends.
Jobs that also store tables take ``output``, the folder to write them to;
without it they go to a new folder in the session's shared storage.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.feed import KIND_COLUMNS
from cargolens.plans import change_reports as chg
from cargolens.plans import custom as cus
from cargolens.plans import feed_reports as rep
from cargolens.plans import histories as his
from cargolens.plans import messages as msg
from cargolens.plans import order_flow as flo
from cargolens.plans import parties as par
from cargolens.plans import publishing as pub
from cargolens.plans import shipment_copies as cop
from cargolens.plans import storage as sto
from cargolens.plans import subscriptions as sub
from cargolens.plans import tracking as trk
from cargolens.plans import volume_trends as vol
from cargolens.session import ensure_settings, scratch_dir
from cargolens.sources.delimited import read_diff_run, write_diff_file
from cargolens.tables import read_table, write_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_settings(spark)
    return read_table(spark, base_dir, name)


# --------------------------------------------------------------------------- messages

def _publish(spark: SparkSession, base_dir: str, feed: DataFrame, kind: str, folder: str) -> DataFrame:
    """Build the signed messages of one feed kind once, store them as ``messages``, and page them by topic in ``outbox``."""
    codes = _t(spark, base_dir, "x12_codes") if kind == "shipment-milestone" else None
    messages = write_table(msg.kind_messages(feed, _t(spark, base_dir, "customer_map"), _t(spark, base_dir, "subscriptions"), kind,
                                             codes, keep_order=True), folder, "messages")
    pub.write_outbox(messages, _t(spark, base_dir, "event_types"), f"{folder}/outbox")
    return messages.select(msg.MESSAGE_COLUMNS)


def shipment_messages(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Signed FULL and last-step DIFF messages of shipment files (ShipmentUpdates), also stored as an ``outbox`` by topic."""
    return _publish(spark, base_dir, _t(spark, base_dir, "feed_rows"), "shipment-info", output or scratch_dir(spark, "messages"))


def invoice_messages(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Signed FULL and last-step DIFF messages of invoice files (CustomerInvoices), also stored as an ``outbox`` by topic."""
    return _publish(spark, base_dir, _t(spark, base_dir, "feed_rows"), "customer-invoices", output or scratch_dir(spark, "messages"))


def milestone_messages(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Signed FULL and diff-history DIFF messages of milestone files (Milestone), also stored as an ``outbox`` by topic."""
    return _publish(spark, base_dir, _t(spark, base_dir, "feed_rows"), "shipment-milestone", output or scratch_dir(spark, "messages"))


def snapshot_messages(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """From two shipment snapshots to messages: write their differences as a diff file and publish what is read back from it."""
    output = output or scratch_dir(spark, "snapshot-messages")
    columns = KIND_COLUMNS["shipment-info"]
    rows = rep.shipment_snapshot_diff(_t(spark, base_dir, "feed_rows")).select(columns).orderBy("file_nbr", F.desc("record_type"))
    path = write_diff_file(rows, output, "prod", "shipment-info", datetime.now(UTC).strftime("%Y%m%dT%H%M-p00-00001"))
    return _publish(spark, base_dir, read_diff_run(spark, path, columns), "shipment-info", output).drop("file_path")


def all_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed messages of all three kinds from one scan, one window and one aggregate."""
    return msg.all_messages(_t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "x12_codes"),
                            _t(spark, base_dir, "customer_map"), _t(spark, base_dir, "subscriptions"))


def milestone_diff_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields changed at each NEW milestone step, and for which customer."""
    return msg.milestone_diff_cells(_t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "x12_codes"),
                                    _t(spark, base_dir, "customer_map"))


# --------------------------------------------------------------------------- tracking

def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return trk.tracking_events(_t(spark, base_dir, "milestone_changes"), _t(spark, base_dir, "order_headers"),
                               _t(spark, base_dir, "shippers"), _t(spark, base_dir, "consignees"),
                               _t(spark, base_dir, "entitlements"))


def tracking_events(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Pending or Error ledger rows, one per ledger id, for eligible status changes.

    Stores the ``ledger`` and, with one row per reason, its ``errors``.
    """
    output = output or scratch_dir(spark, "tracking")
    now = F.current_timestamp()
    trk.write_ledger(_ledger(spark, base_dir), f"{output}/ledger", now, F.unix_micros(now))
    ledger = trk.read_ledger(spark, f"{output}/ledger").select(trk.LEDGER_COLUMNS)
    trk.error_rows(ledger).write.mode("append").parquet(f"{output}/errors")
    return ledger


def _deliveries(spark: SparkSession, base_dir: str, ledger: DataFrame) -> DataFrame:
    return trk.tracking_deliveries_from_ledger(ledger, _t(spark, base_dir, "event_types"), _t(spark, base_dir, "subscriptions"))


def tracking_deliveries(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """One outbox message per Pending ledger row and full-payload subscriber.

    Stores the ``ledger`` and the ``outbox``. Once all messages are in the outbox, their ledger rows become Delivered.
    """
    output = output or scratch_dir(spark, "deliveries")
    path, now = f"{output}/ledger", F.current_timestamp()
    trk.write_ledger(_ledger(spark, base_dir), path, now, F.unix_micros(now))
    pending = trk.read_ledger(spark, path).where("delivery_status = 'Pending'")
    outbox = write_table(_deliveries(spark, base_dir, pending), output, "outbox")
    trk.write_ledger(pending.withColumn("delivery_status", F.lit("Delivered")), path, now, F.unix_micros(now))
    return outbox


def process_state_log(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Final processing state of every change record, served from the stored ``states`` log."""
    log = trk.state_changes(_t(spark, base_dir, "milestone_changes"), _ledger(spark, base_dir))
    return trk.latest_states(write_table(log, output or scratch_dir(spark, "states"), "states"))


def tracking_error_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error rows per reason, orders affected, and share of all ledger rows."""
    return trk.tracking_error_breakdown(_ledger(spark, base_dir))


# --------------------------------------------------------------------------- subscriptions

def subscription_requests(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Outcome of every subscribe request, applied in arrival order.

    Stores the new ``subscriptions`` table; it holds the customers' secrets as the old one does.
    """
    out, table = sub.apply_subscribe_requests(_t(spark, base_dir, "api_requests"), _t(spark, base_dir, "api_keys"),
                                              _t(spark, base_dir, "subscriptions"), _t(spark, base_dir, "event_types"))
    write_table(table, output or scratch_dir(spark, "subscriptions"), "subscriptions")
    return out


def unsubscribe_requests(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Outcome of every unsubscribe request, applied in arrival order.

    Stores the new ``subscriptions`` table; it holds the customers' secrets as the old one does.
    """
    out, table = sub.apply_unsubscribe_requests(_t(spark, base_dir, "api_requests"), _t(spark, base_dir, "api_keys"),
                                                _t(spark, base_dir, "subscriptions"))
    write_table(table, output or scratch_dir(spark, "subscriptions"), "subscriptions")
    return out


def register_event_types(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Outcome of every new-event-type request (admins only).

    Stores the new ``event_types`` table.
    """
    out, table = sub.apply_event_type_requests(_t(spark, base_dir, "api_requests"), _t(spark, base_dir, "api_keys"),
                                               _t(spark, base_dir, "event_types"))
    write_table(table, output or scratch_dir(spark, "event_types"), "event_types")
    return out


def subscription_replay(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The subscriptions in force after all requests of the log, taken in one order.

    Stores the new ``subscriptions`` and ``event_types`` tables; the former holds the customers' secrets as the old one does.
    """
    _, subs, types = sub.replay_requests(*(_t(spark, base_dir, n) for n in ("api_requests", "api_keys", "subscriptions", "event_types")))
    folder = output or scratch_dir(spark, "subscriptions")
    return sub.subscriptions_in_force(write_table(subs, folder, "subscriptions"), write_table(types, folder, "event_types"))


def audit_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer behind every request's key and the gateway's Allow or Deny."""
    return sub.audit_requests(_t(spark, base_dir, "api_requests"), _t(spark, base_dir, "api_keys"))


def list_event_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registered event type (the whole registry)."""
    return sub.list_event_types(_t(spark, base_dir, "event_types"))


def subscription_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer against every event type, with its subscription preference."""
    return sub.subscription_coverage(_t(spark, base_dir, "customer_map"), _t(spark, base_dir, "event_types"),
                                     _t(spark, base_dir, "subscriptions"))


def orphan_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriptions of unknown customers or types, and key holders without any subscription."""
    return sub.orphan_subscriptions(_t(spark, base_dir, "subscriptions"), _t(spark, base_dir, "customer_map"),
                                    _t(spark, base_dir, "event_types"), _t(spark, base_dir, "api_keys"))


def customer_set_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership of every customer id in the map, the key table and the subscriptions."""
    return sub.customer_set_compare(_t(spark, base_dir, "customer_map"), _t(spark, base_dir, "api_keys"),
                                    _t(spark, base_dir, "subscriptions"))



def _messages_with_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.all_messages(_t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "x12_codes"),
                            _t(spark, base_dir, "customer_map"), _t(spark, base_dir, "subscriptions"),
                            keep_order=True)


def classify_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per file: topic, kind, event type and row counts."""
    return rep.classify_feed(_t(spark, base_dir, "feed_rows"))


def file_path_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder, name, stage, kind, stamp, part and sequence of every file name."""
    return rep.file_path_parts(_t(spark, base_dir, "feed_rows"))


def feed_quality_report(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Per file: rows dropped under each rule, accepted rows and repeated ids.

    Stores the dropped rows with their reasons as ``quarantine``.
    """
    write_table(feed_quarantine(spark, base_dir), output or scratch_dir(spark, "quality"), "quarantine")
    return rep.feed_quality_report(_t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "customer_map"))


def missing_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, empty and blank cells per file kind and column (one pass, then unpivot)."""
    return rep.missing_value_report(_t(spark, base_dir, "feed_rows"))


def late_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose event happened more than ``days`` days before the file was written."""
    return rep.late_feed_rows(_t(spark, base_dir, "feed_rows"))


def recode_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Milestone rows: stop of the status, parsed weight and weight clipped to [low, high]."""
    return rep.recode_statuses(_t(spark, base_dir, "feed_rows"))


def coerce_feed_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed event time, pieces, weight and invoice total, with a count of failed cells."""
    return rep.coerce_feed_types(_t(spark, base_dir, "feed_rows"))


def invoice_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice totals as decimals with half-even rounding and null-aware flags."""
    return rep.invoice_amounts(_t(spark, base_dir, "feed_rows"))


def invoice_number_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipment part and revision of 'INV-<digits>-<digits>' numbers; digits in remarks masked."""
    return rep.invoice_number_extract(_t(spark, base_dir, "feed_rows"))


def remark_keyword_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold mentions (case-insensitive), first 'damaged' position and leading quote."""
    return rep.remark_keyword_match(_t(spark, base_dir, "feed_rows"))


def remark_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per white-space separated word of each remark; no words give one null row."""
    return rep.remark_tokens(_t(spark, base_dir, "feed_rows"))


def feed_row_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """SHA-256 of the row's values (null-aware) and how often that content repeats."""
    return rep.feed_row_fingerprint(_t(spark, base_dir, "feed_rows"))


def sample_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return rep.sample_files(_t(spark, base_dir, "feed_rows"))


def customer_match_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of feed bill-to keys and the customer map; null keys match null keys."""
    return rep.customer_match_outer(_t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "customer_map"))


def audited_customer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key pair: feed rows, map rows, match marker and whether many-to-one holds."""
    return rep.audited_customer_join(_t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "customer_map"))


def customer_feed_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bill-to customer and kind: rows, shipments, weights and event time range."""
    return rep.customer_feed_summary(_t(spark, base_dir, "feed_rows"))


def customer_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct shipments, files and statuses per bill-to customer (null group kept)."""
    return rep.customer_distinct_counts(_t(spark, base_dir, "feed_rows"))


def busy_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of shipments with at least ``min_new`` NEW rows in one file, with their share of the file."""
    return rep.busy_shipments(_t(spark, base_dir, "feed_rows"))


def customer_volume_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank customers by row count within each kind: average, min, dense and first ranks."""
    return rep.customer_volume_rank(_t(spark, base_dir, "feed_rows"))


def top_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments whose row-count rank (ties share the lowest rank) is at most ``k``."""
    return rep.top_shipments(_t(spark, base_dir, "feed_rows"))


def service_kind_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of service level by kind, and each count's share of its kind."""
    return rep.service_kind_crosstab(_t(spark, base_dir, "feed_rows"))


def status_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Milestone rows per bill-to customer by stop, with row totals and an 'All' margin row."""
    return rep.status_pivot(_t(spark, base_dir, "feed_rows"))


def service_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator column per service level category for shipment rows."""
    return rep.service_one_hot(_t(spark, base_dir, "feed_rows"))


def weight_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right-closed fixed bins and quartile bins of shipment weights."""
    return rep.weight_bins(_t(spark, base_dir, "feed_rows"))


def feed_long_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per non-null cell: file, line, column name and value."""
    return rep.feed_long_form(_t(spark, base_dir, "feed_rows"))


def snapshot_diff(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """OLD/NEW rows of shipments whose previous and current snapshots differ.

    Stores them as table ``snapshot_diff`` and as a headed delimited feed of this run.
    """
    output = output or scratch_dir(spark, "snapshot-diff")
    rows = write_table(rep.shipment_snapshot_diff(_t(spark, base_dir, "feed_rows")), output, "snapshot_diff")
    write_diff_file(rows, output, "prod", "shipment-info", datetime.now(UTC).strftime("%Y%m%dT%H%M-p00-00001"))
    return rows


def filled_new_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last NEW row of each shipment with null or empty fields filled from its last OLD row."""
    return rep.filled_new_rows(_t(spark, base_dir, "feed_rows"))


def net_shipment_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and shipment: last OLD row against last NEW row, differing cells only."""
    return rep.net_shipment_changes(_t(spark, base_dir, "feed_rows"))


def baseline_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each NEW row, the latest OLD row of the same shipment at or before its time."""
    return rep.baseline_asof(_t(spark, base_dir, "feed_rows"))


def status_timeline_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shipment's OLD and NEW statuses on one time line, each side carried forward."""
    return rep.status_timeline_merge(_t(spark, base_dir, "feed_rows"))


def weight_interpolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing weights filled linearly (by position) between known weights of the same shipment."""
    return rep.weight_interpolation(_t(spark, base_dir, "feed_rows"))


def rolling_invoice_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: mean and max of the last ``n`` invoice totals (null below ``min_periods``)."""
    return rep.rolling_invoice_mean(_t(spark, base_dir, "feed_rows"))


def weight_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance, deviation, standard error, skew and kurtosis of weights per service level."""
    return rep.weight_moments(_t(spark, base_dir, "feed_rows"))


def weight_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles (linear) and the nearest-rank median of weights per service level."""
    return rep.weight_quantiles(_t(spark, base_dir, "feed_rows"))


def describe_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of pieces and weight per kind."""
    return rep.describe_shipments(_t(spark, base_dir, "feed_rows"))


def pieces_weight_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covariance and Pearson, Spearman and Kendall correlation of pieces and weight."""
    return rep.pieces_weight_correlation(_t(spark, base_dir, "feed_rows"))


def ewm_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted exponentially weighted mean of daily row counts per kind."""
    return rep.ewm_daily_volume(_t(spark, base_dir, "feed_rows"))


def sorted_feed_rows(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Feed rows in shipment, then newest-event-first order, with their global position.

    Stores them in that order: file by file, and within each file.
    """
    rows = rep.sorted_feed_rows(_t(spark, base_dir, "feed_rows"))
    return write_table(rows.orderBy("position"), output or scratch_dir(spark, "sorted-feed"), "sorted_feed_rows")


def change_image_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with each image field's value and type tag as columns."""
    return chg.change_image_flatten(_t(spark, base_dir, "milestone_changes"))


def dedup_change_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered row, flagging the one kept per event id and repeated UUids."""
    return chg.dedup_change_records(_t(spark, base_dir, "milestone_changes"))


def status_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of every status text, flagging all most-frequent codes."""
    return chg.status_frequencies(_t(spark, base_dir, "milestone_changes"))


def status_codes_encoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stable integer code per status text: known codes first, each group sorted."""
    return chg.status_codes_encoded(_t(spark, base_dir, "milestone_changes"))


def order_status_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last status per order and open-high-low-close of its stop numbers."""
    return chg.order_status_span(_t(spark, base_dir, "milestone_changes"))


def change_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: time since the previous change and whether the status changed."""
    return chg.change_gaps(_t(spark, base_dir, "milestone_changes"))


def running_change_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, in arrival order: running count of changes and of stop-2 statuses."""
    return chg.running_change_count(_t(spark, base_dir, "milestone_changes"))


def trailing_day_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: changes (and distinct statuses) in the 24 hours up to each arrival."""
    return chg.trailing_day_changes(_t(spark, base_dir, "milestone_changes"))


def first_last_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ``k`` and last ``k`` changes of each order, with positions from both ends."""
    return chg.first_last_changes(_t(spark, base_dir, "milestone_changes"))


def daily_status_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's status at the end of every day, carried forward to the data's last day."""
    return chg.daily_status_fill(_t(spark, base_dir, "milestone_changes"))


def eta_window_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes whose event time lies in the ``hours`` before the order's promised arrival."""
    return chg.eta_window_changes(_t(spark, base_dir, "milestone_changes"), _t(spark, base_dir, "order_headers"))


def event_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar fields of each change's event time (Monday is weekday 0)."""
    return chg.event_date_parts(_t(spark, base_dir, "milestone_changes"))


def arrival_rounding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival floored, ceiled and rounded (half to even) to ``minutes``, and as text."""
    return chg.arrival_rounding(_t(spark, base_dir, "milestone_changes"))


def arrival_local_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival as local wall-clock time, in the ledger's text format, and its UTC offset."""
    return chg.arrival_local_time(_t(spark, base_dir, "milestone_changes"))


def eta_business_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promised arrival shifted by two business days and one month, and its lead time."""
    return chg.eta_business_offsets(_t(spark, base_dir, "order_headers"), _t(spark, base_dir, "milestone_changes"))


def business_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day of the stream's arrival span with weekday, ISO week and business-day numbering."""
    return chg.business_calendar(_t(spark, base_dir, "milestone_changes"))


def hourly_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, distinct records and orders per arrival hour, empty hours included."""
    return chg.hourly_change_counts(_t(spark, base_dir, "milestone_changes"))


def weighted_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangular-weighted 3-day moving average of daily change counts per stop."""
    return chg.weighted_daily_volume(_t(spark, base_dir, "milestone_changes"))


def change_arrival_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stop and arrival day: latency percentiles, maximum and count of day-late records."""
    return chg.change_arrival_latency(_t(spark, base_dir, "milestone_changes"))


def stream_sequence_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: unique, arrival-ordered sequence numbers; per file: a gapless line run."""
    return chg.stream_sequence_checks(_t(spark, base_dir, "milestone_changes"), _t(spark, base_dir, "feed_rows"))


def order_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipper and consignee rows in one table, matched by column meaning and labelled by role."""
    return par.order_parties(_t(spark, base_dir, "shippers"), _t(spark, base_dir, "consignees"))


def name_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names trimmed, white space collapsed, upper-cased; zips left-padded to five digits."""
    return par.name_cleanup(_t(spark, base_dir, "shippers"), _t(spark, base_dir, "consignees"))


def name_unicode_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group shipper names that differ only in case or compatibility forms."""
    return par.name_unicode_fold(_t(spark, base_dir, "shippers"))


def apply_rows_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller-supplied per-row function over the feed rows, with a declared schema."""
    return cus.apply_rows_udf(_t(spark, base_dir, "feed_rows"))


def apply_aggregate_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: a custom reducer over all its changes and over a rolling frame of three."""
    return cus.apply_aggregate_udf(_t(spark, base_dir, "milestone_changes"))


def apply_groups_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two chained table functions per shipment of a file (the unit a diff file carries)."""
    return cus.apply_groups_udf(_t(spark, base_dir, "feed_rows"))


def delimited_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the feed as headed CSV per file and read it back with an explicit schema."""
    return sto.delimited_export(spark, _t(spark, base_dir, "feed_rows"))


def json_records_io(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write requests as JSON lines, read them back and type the subscription bodies."""
    return sto.json_records_io(spark, _t(spark, base_dir, "api_requests"))


def partitioned_feed_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the feed partitioned by kind and file date; read one kind and month back by pruning."""
    return sto.partitioned_feed_write(spark, _t(spark, base_dir, "feed_rows"))


def lookup_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup rows a feed needs: customers of its bill-to keys and X12 codes of its statuses."""
    return sto.lookup_reads(_t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "customer_map"),
                            _t(spark, base_dir, "x12_codes"))


def sql_script_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the per-feed diff scripts: each exports the OLD/NEW rows of changed snapshots."""
    return sto.sql_script_run(spark, _t(spark, base_dir, "feed_rows"))


def _addressees(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.message_addressees(_t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "customer_map"),
                                  _t(spark, base_dir, "subscriptions"))


def publish_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: FULL and DIFF counts, pages, last page size, first DIFF page and backlog."""
    return pub.publish_batches(_addressees(spark, base_dir))


def customer_change_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, file day and event type: FULL and DIFF counts, shipments and changed fields."""
    return pub.customer_change_digest(msg.message_changes(
        _t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "x12_codes"), _t(spark, base_dir, "customer_map"),
        _t(spark, base_dir, "subscriptions")))


def field_change_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each field changes in the message diffs of each kind."""
    return pub.field_change_hotspots(_t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "x12_codes"),
                                     _t(spark, base_dir, "customer_map"))


def subscriber_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event type and preference: subscribers and the messages they would receive."""
    return pub.subscriber_reach(_t(spark, base_dir, "event_types"), _t(spark, base_dir, "subscriptions"),
                                _addressees(spark, base_dir), _deliveries(spark, base_dir, _ledger(spark, base_dir)))


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows dropped by the message jobs, with the first rule each fails."""
    return rep.quarantine_rows(_t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "customer_map"))


def tracking_error_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger's error table: one row per Error ledger id and reason."""
    return trk.error_rows(_ledger(spark, base_dir))


def message_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """All messages routed to their topic and paged per file, with stable ids."""
    messages = write_table(_messages_with_stats(spark, base_dir), scratch_dir(spark, "messages"), "messages")
    out = pub.route_topics(pub.paged_messages(messages),
                           _t(spark, base_dir, "event_types"))
    return out.select("message_id", "topic", "file_path", "page", "message_kind", "id", "file_nbr",
                      "customer_id", "body", "signature")


def feed_file_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every arrived feed file with its arrival time and place among files of the same stamp."""
    return his.feed_file_registry(_t(spark, base_dir, "file_notices"), _t(spark, base_dir, "feed_rows"))


def shipment_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shipment's history as dated versions without gaps."""
    return his.shipment_versions(_t(spark, base_dir, "feed_rows"))


def weekly_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing statement per customer, currency and week, with a running total."""
    return his.weekly_statements(_t(spark, base_dir, "feed_rows"))


def invoice_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices whose total stands out from the customer's neighbouring ones."""
    return his.invoice_outliers(_t(spark, base_dir, "feed_rows"))


def invoice_weight_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge per pound of every invoice, by the shipment's weight at that time."""
    return his.invoice_weight_rates(_t(spark, base_dir, "feed_rows"))


def silent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes after which an open order went silent for two days."""
    return flo.silent_orders(_t(spark, base_dir, "milestone_changes"))


def shift_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes and orders per 12-hour shift, quiet shifts included."""
    return flo.shift_workload(_t(spark, base_dir, "milestone_changes"))


def lane_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries, punctuality and duration per pair of shipper and consignee state."""
    return flo.lane_performance(_t(spark, base_dir, "milestone_changes"), _t(spark, base_dir, "order_headers"),
                                _t(spark, base_dir, "shippers"), _t(spark, base_dir, "consignees"))


def status_volume_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a status arrives far more or less often than its recent history suggests."""
    return vol.status_volume_alerts(_t(spark, base_dir, "milestone_changes"))


def pickup_delivery_link(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day by day, how closely delivery-side status volume moves with pickup-side volume."""
    return vol.pickup_delivery_link(_t(spark, base_dir, "milestone_changes"))


def delivery_receipts(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Every feed message settled against the broker's receipts.

    Stores ``settled_messages``, and from it ``unpublished`` for the publisher and ``dead_letters``.
    """
    folder = output or scratch_dir(spark, "receipts")
    settled = write_table(pub.settled_messages(_addressees(spark, base_dir), _t(spark, base_dir, "broker_receipts")),
                          folder, "settled_messages")
    write_table(settled.where("state = 'Unpublished'"), folder, "unpublished")
    write_table(settled.where("state = 'GivenUp'"), folder, "dead_letters")
    return settled


def customer_delivery_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer and day, how long after a feed file arrives its messages are acknowledged, and how many are missing."""
    registry = his.feed_file_registry(_t(spark, base_dir, "file_notices"), _t(spark, base_dir, "feed_rows"))
    return pub.customer_delivery_times(
        pub.settled_messages(_addressees(spark, base_dir), _t(spark, base_dir, "broker_receipts")), registry)


def invoice_basis_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which shipment details applied while each invoiced amount stood."""
    return his.invoice_basis_history(_t(spark, base_dir, "feed_rows"))


def invoice_audit_sample(spark: SparkSession, base_dir: str, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """Invoices drawn for a manual audit, larger totals being more likely."""
    return his.invoice_audit_sample(_t(spark, base_dir, "feed_rows"), fraction, seed)


def broker_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times when the broker accepted nothing, and the messages caught in them that never got through."""
    return pub.broker_outages(_t(spark, base_dir, "broker_receipts"))


def feed_continuity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each diff file continues where the one before it left off."""
    feed = _t(spark, base_dir, "feed_rows")
    return his.feed_continuity(feed, his.feed_file_registry(_t(spark, base_dir, "file_notices"), feed))


def foreign_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many change messages show a customer values from rows that belong to another customer."""
    return pub.foreign_value_audit(*(_t(spark, base_dir, n) for n in ("feed_rows", "x12_codes", "customer_map", "subscriptions")))


def _registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return his.feed_file_registry(_t(spark, base_dir, "file_notices"), _t(spark, base_dir, "feed_rows"))


def current_shipments(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Every shipment as the feed's files left it, deletions included.

    The table is kept under ``output``: a later run with the same folder applies only new files.
    """
    return cop.update_current_shipments(_t(spark, base_dir, "feed_rows"), _registry(spark, base_dir),
                                        output or scratch_dir(spark, "current-shipments"))


def change_copy_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that a customer who follows change messages only has wrong in the end."""
    return cop.change_copy_drift(_t(spark, base_dir, "feed_rows"), _t(spark, base_dir, "customer_map"),
                                 _t(spark, base_dir, "subscriptions"), _registry(spark, base_dir))


def estimated_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """When open orders without a promised arrival should be delivered, judging by delivered ones."""
    return flo.estimated_arrivals(_t(spark, base_dir, "milestone_changes"), _t(spark, base_dir, "order_headers"))
