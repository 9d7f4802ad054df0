"""Feed layout, file-name classification and text-to-value parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of the feed table, in table order (file and position first).
FEED_COLUMNS = [
    "file_path", "line_no", "id", "file_nbr", "bill_to_nbr", "source_system", "record_type",
    "event_date", "order_status", "house_bill", "shipper_name", "consignee_name", "origin_city",
    "dest_city", "pieces", "weight_lb", "service_level", "eta_date", "invoice_nbr",
    "invoice_total", "currency", "remarks",
]
VALUE_COLUMNS = FEED_COLUMNS[2:]

# The columns each kind of feed file carries, in file order.
KIND_COLUMNS = {
    "shipment-info": [
        "id", "file_nbr", "bill_to_nbr", "source_system", "record_type", "event_date", "house_bill",
        "shipper_name", "consignee_name", "origin_city", "dest_city", "pieces", "weight_lb",
        "service_level", "eta_date", "remarks",
    ],
    "customer-invoices": [
        "id", "file_nbr", "bill_to_nbr", "source_system", "record_type", "event_date", "house_bill",
        "invoice_nbr", "invoice_total", "currency", "remarks",
    ],
    "shipment-milestone": [
        "id", "file_nbr", "bill_to_nbr", "source_system", "record_type", "event_date", "order_status",
        "house_bill", "shipper_name", "consignee_name", "origin_city", "dest_city", "pieces",
        "weight_lb", "service_level", "remarks",
    ],
}

# File kind to the event type its messages are published under; the kinds are
# tested in this order against the name part of the file.
KIND_EVENT_TYPE = {
    "shipment-info": "ShipmentUpdates",
    "customer-invoices": "CustomerInvoices",
    "shipment-milestone": "Milestone",
}

FILE_SUFFIX = "-diff.csv000"
SENTINEL_TIME = "1900-01-01 00:00:00.000"


def file_topic(path: Column, stage: str = "prod") -> Column:
    """Name part between '<last slash><stage>-' and '-diff.csv000', else null."""
    pattern = "/" + stage + r"-([^/]*?)-diff\.csv000[^/]*$"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))


def kind_of_topic(topic: Column) -> Column:
    """The first feed kind the topic contains, else null."""
    expr = None
    for kind in KIND_EVENT_TYPE:
        cond = topic.contains(kind)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def feed_kind(path: Column, stage: str = "prod") -> Column:
    """Kind of a feed file from its path (null for other stages and unknown names).

    The name part is extracted once; an unmatched path gives '' which names
    no kind, so no separate match test is needed.
    """
    topic = F.regexp_extract(path, "/" + stage + r"-([^/]*?)-diff\.csv000[^/]*$", 1)
    return kind_of_topic(topic)


def event_type_of_kind(kind: Column) -> Column:
    expr = None
    for k, et in KIND_EVENT_TYPE.items():
        expr = F.when(kind == k, F.lit(et)) if expr is None else expr.when(kind == k, F.lit(et))
    return expr


def file_stamp(path: Column) -> Column:
    """The yyyymmddThhmm stamp of a feed file name as a UTC timestamp, else null."""
    name = F.substring_index(path, "/", -1)
    stamp = F.regexp_extract(name, r"-(\d{8}T\d{4})-", 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit("yyyyMMdd'T'HHmm")))


def file_date(path: Column) -> Column:
    """The yyyymmdd date written in a feed file name after its kind, else null."""
    name = F.substring_index(path, "/", -1)
    day = F.regexp_extract(name, r"-(\d{8})T\d{4}-", 1)
    return F.when(day != "", F.try_to_date(day, "yyyyMMdd"))


def parse_event_time(text: Column, keep_sentinel: bool = False) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with optional '.SSS' as a UTC timestamp.

    Unparseable text gives null; the 1900-01-01 sentinel gives null unless
    ``keep_sentinel``.
    """
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?$")
    ts = F.when(ok, F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
    ))
    if keep_sentinel:
        return ts
    return F.when(~text.startswith("1900-01-01 00:00:00"), ts)


def parse_event_time_ms(text: Column) -> Column:
    """Strict 'yyyy-MM-dd HH:mm:ss.SSS' as a UTC timestamp (sentinel kept)."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$")
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS")))


def _decimal_text(text: Column) -> Column:
    cleaned = F.regexp_replace(text, ",", "")
    return F.when(cleaned.rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"), F.trim(cleaned))


def parse_weight(text: Column) -> Column:
    """Text with thousands commas as a double; empty or invalid text gives null."""
    return _decimal_text(text).try_cast("double")


def parse_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Text with thousands commas as a decimal, rounded half-even to ``scale``.

    Places beyond those that the cast keeps matter only as being zero or not,
    so a single digit stands for them and the value is rounded once.
    """
    kept = max(scale, 10)
    exact, long_tail = _decimal_text(text), rf"^([+-]?\d*\.\d{{{kept}}})(\d+)$"
    tail = F.regexp_extract(exact, long_tail, 2)
    short = F.when(tail.rlike("[1-9]"), F.concat(F.regexp_extract(exact, long_tail, 1), F.lit("1"))).otherwise(exact)
    num = short.try_cast(f"decimal(38,{kept + 1})")
    return F.bround(num, scale).try_cast(f"decimal({precision},{scale})")


def parse_pieces(text: Column) -> Column:
    """A whole number, accepting a '.0' fraction; else null."""
    ok = text.rlike(r"^\s*[+-]?\d+(\.0+)?\s*$")
    return F.when(ok, F.regexp_replace(F.trim(text), r"\.0+$", "").try_cast("int"))


def is_blank(text: Column) -> Column:
    """Non-empty text made only of white space."""
    return text.rlike(r"^[ \t\r\n\f\x0B]+$")
