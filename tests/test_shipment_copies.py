"""The table of current shipments and customers' copies against plain replays, and messages from a written diff file."""

import csv
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cargolens import jobs
from cargolens.functions.feed import FEED_COLUMNS, KIND_COLUMNS
from cargolens.plans import histories, shipment_copies as C
from cargolens.tables import read_table
from tests.brute import messages as B
from tests.conftest import data_dir

SHIPMENT = KIND_COLUMNS["shipment-info"]


def path_of(day: int, part: int) -> str:
    return f"in/prod-shipment-info-202604{day:02d}T0000-p00-{part:05d}-diff.csv000"


@pytest.fixture(scope="module")
def history(spark):
    """Made-up feed of ten files in which shipments come, change, go and return; two files share a stamp."""
    rng = random.Random(5)
    rows = []
    for day, part in [(1, 9), (1, 2)] + [(d, 1) for d in range(2, 10)]:
        line = 0
        for ship in rng.sample(range(12), 7):
            for kind in rng.choice([["OLD"], ["NEW"], ["OLD", "NEW"], ["OLD", "NEW", "NEW"], ["NEW", "OLD"], ["old"]]):
                line += 1
                values = dict.fromkeys(FEED_COLUMNS) | {c: rng.choice(["a", "b", "", None]) for c in ("remarks", "pieces", "dest_city")}
                rows.append(values | {
                    "file_path": path_of(day, part), "line_no": line, "id": f"{day}-{part}-{line}", "file_nbr": None if ship == 11 else f"F{ship}",
                    "bill_to_nbr": f"B{ship % 3 if rng.random() < 0.8 else 0}", "source_system": "S", "record_type": kind,
                    "event_date": rng.choice(["", "2026-04-01 00:00:00.000", f"2026-03-{rng.randint(1, 28):02d} 10:00:00"])})
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in FEED_COLUMNS)
    feed = spark.createDataFrame([tuple(r[c] for c in FEED_COLUMNS) for r in rows], schema)
    # Of the two files of one stamp, the one with the larger name arrived first.
    notices = spark.createDataFrame([(path_of(1, 9), "ObjectCreated:Put", 1), (path_of(1, 2), "ObjectCreated:Put", 2)],
                                    "file_path string, event_name string, at int").withColumn("notified_at", F.timestamp_seconds("at"))
    order = [path_of(1, 9), path_of(1, 2)] + [path_of(d, 1) for d in range(2, 10)]
    return rows, feed, histories.feed_file_registry(notices, feed), order


def test_current_shipments_equal_a_replay_in_one_run_and_in_several(history, tmp_path):
    rows, feed, registry, order = history
    table, want = {}, []
    for path in order:
        mine = [r for r in rows if r["file_path"] == path and r["file_nbr"] and r["record_type"] in ("OLD", "NEW")]
        for ship in {r["file_nbr"] for r in mine}:
            new = [r for r in mine if r["file_nbr"] == ship and r["record_type"] == "NEW"]
            if new:
                last = max(new, key=lambda r: r["line_no"])
                table[ship] = last | {"inserted_by": table.get(ship, {"inserted_by": path})["inserted_by"]}
            else:
                table.pop(ship, None)
    want = sorted(repr(tuple(r[c] for c in C.CURRENT_COLUMNS)) for r in table.values())
    assert len({r["inserted_by"] for r in table.values()}) > 2

    def result(df):
        return sorted(repr(tuple(r)) for r in df.collect())

    assert result(C.update_current_shipments(feed, registry, str(tmp_path / "once"))) == want
    for n in (1, 4, 4, 10):
        several = C.update_current_shipments(feed.where(F.col("file_path").isin(order[:n])), registry, str(tmp_path / "several"))
    assert result(several) == want


def test_copy_drift_equals_a_replay_of_the_messages(spark, history):
    rows, feed, registry, order = history
    customers = [{"cust_nbr": f"B{i}", "source_system": "S", "id": f"C{i}"} for i in range(3)]
    # Made-up secrets; the last customer has none and gets no messages.
    subs = [{"customer_id": f"C{i}", "event_type": "ShipmentUpdates", "preference": "Change", "shared_secret": s}
            for i, s in enumerate(["x", "y", None])]
    sent = [dict(zip(("file_path", "kind", "id", "file_nbr", "customer_id", "body"), m)) for m in B.messages(rows, customers, subs, "shipment-info")]
    lines = {r["id"]: r["line_no"] for r in rows}
    want = {}
    for m in sorted(sent, key=lambda m: (order.index(m["file_path"]), m["kind"] == "DIFF",
                                         B.order_key(json.loads(m["body"]) | {"_pos": lines[m["id"]]}) if m["kind"] == "FULL" else ())):
        body, key = json.loads(m["body"]), (m["customer_id"], m["file_nbr"])
        copy = want.setdefault(key, {"n": 0, "copy": dict(body)})
        if m["kind"] == "FULL":
            copy["last"] = body
        else:
            copy["n"] += 1
            copy["copy"].update({f: v["new"] for f, v in body["changes"].items()})
    want = sorted((*k, v["n"], sorted(f for f in SHIPMENT if f not in ("id", "record_type") and v["copy"][f] != v["last"][f])) for k, v in want.items())
    got = C.change_copy_drift(feed, spark.createDataFrame(customers), spark.createDataFrame(
        subs, "customer_id string, event_type string, preference string, shared_secret string"), registry)
    assert sorted((r[0], r[1], r[2], list(r[3])) for r in got.collect()) == want
    assert any(r[3] for r in want) and any(not r[3] for r in want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshot_messages_come_from_the_written_file(spark, tmp_path, scale):
    d = data_dir(scale)
    got = jobs.snapshot_messages(spark, d, str(tmp_path))
    (folder,) = tmp_path.glob("prod-shipment-info-*-diff.csv000")
    rows = []
    for part in sorted(folder.glob("part-*")):
        with open(part, encoding="utf-8", newline="") as f:
            rows += [{c: v.strip() for c, v in r.items()} for r in csv.DictReader(f)]
    assert [(r["file_nbr"], r["record_type"] == "NEW") for r in rows] == sorted((r["file_nbr"], r["record_type"] == "NEW") for r in rows)
    feed = [dict.fromkeys(FEED_COLUMNS) | r | {"file_path": "in/" + folder.name, "line_no": i} for i, r in enumerate(rows)]
    lookups = [[{k: None if pd.isna(v) else v for k, v in r.items()} for r in pd.read_parquet(f"{d}/{n}.parquet").to_dict("records")]
               for n in ("customer_map", "subscriptions")]
    want = sorted(tuple(m[1:]) for m in B.messages(feed, *lookups, "shipment-info"))
    assert sorted(tuple(r) for r in got.collect()) == want != []


def test_outbox_pages_hold_twenty_messages_full_ones_first(spark, tmp_path):
    messages = jobs.shipment_messages(spark, data_dir("sf0.01"), str(tmp_path))
    outbox = spark.read.parquet(str(tmp_path / "outbox"))
    assert outbox.count() == messages.count()
    pages = outbox.groupBy("file_path", "page").agg(F.count("*").alias("n"), F.count_if(F.col("message_kind") == "DIFF").alias("diffs"))
    by_file = {}
    for r in sorted(pages.collect()):
        by_file.setdefault(r.file_path, []).append(r)
    for rows in by_file.values():
        assert [r.page for r in rows] == list(range(1, len(rows) + 1)) and all(r.n == 20 for r in rows[:-1])
        first = next((i for i, r in enumerate(rows) if r.diffs), len(rows))
        assert all(r.diffs == r.n for r in rows[first + 1:])


def test_delivered_ledger_rows_have_their_messages_in_the_outbox(spark, tmp_path):
    from cargolens.plans.tracking import read_ledger
    outbox = jobs.tracking_deliveries(spark, data_dir("sf0.001"), str(tmp_path))
    ledger = read_ledger(spark, str(tmp_path / "ledger"))
    assert {r[0] for r in ledger.select("delivery_status").distinct().collect()} == {"Delivered", "Error"}
    assert outbox.join(ledger.where("delivery_status = 'Delivered'"), "id", "left_anti").count() == 0 < outbox.count()


def test_dropped_rows_are_stored_with_their_reason(spark, tmp_path):
    report = jobs.feed_quality_report(spark, data_dir("sf0.001"), str(tmp_path))
    assert read_table(spark, str(tmp_path), "quarantine").count() > 0 < report.count()
