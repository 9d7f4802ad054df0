"""Feed-to-message jobs against the row-by-row oracle, on real and odd tables."""

import json

import pandas as pd
import pytest

from cargolens import jobs
from cargolens.plans import messages as M
from cargolens.tables import read_table
from tests.brute import messages as B
from tests.conftest import data_dir


def _records(path):
    df = pd.read_parquet(path)
    return [{k: (None if pd.isna(v) else v) for k, v in r.items()} for r in df.to_dict("records")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    d = data_dir(request.param)
    names = ["feed_rows", "customer_map", "subscriptions", "x12_codes"]
    return ({n: read_table(spark, d, n) for n in names},
            {n: _records(f"{d}/{n}.parquet") for n in names})


def _spark_messages(df):
    return sorted(tuple(r) for r in df.select(*M.MESSAGE_COLUMNS).collect())


@pytest.mark.parametrize("kind", ["shipment-info", "customer-invoices", "shipment-milestone"])
def test_messages_match_oracle(tables, kind):
    sdf, py = tables
    x12 = sdf["x12_codes"] if kind == "shipment-milestone" else None
    got = _spark_messages(M.kind_messages(sdf["feed_rows"], sdf["customer_map"], sdf["subscriptions"], kind, x12))
    want = sorted(B.messages(py["feed_rows"], py["customer_map"], py["subscriptions"], kind,
                             py["x12_codes"] if x12 is not None else None))
    assert len(got) == len(want)
    assert got == want


def test_milestone_cells_match_oracle(tables):
    sdf, py = tables
    got = sorted(tuple(r) for r in M.milestone_diff_cells(sdf["feed_rows"], sdf["x12_codes"],
                                                          sdf["customer_map"]).collect())
    want = sorted(B.milestone_cells(py["feed_rows"], py["customer_map"], py["x12_codes"]))
    assert got == want


def _feed(spark, rows):
    cols = ["file_path", "line_no", "id", "file_nbr", "bill_to_nbr", "source_system", "record_type", "event_date",
            "order_status", "house_bill", "shipper_name", "consignee_name", "origin_city", "dest_city", "pieces",
            "weight_lb", "service_level", "eta_date", "invoice_nbr", "invoice_total", "currency", "remarks"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols)
    return spark.createDataFrame(full, schema)


SHIP = "in/prod-shipment-info-20260401T0000-p00-00001-diff.csv000"
MILE = "in/prod-shipment-milestone-20260401T0000-p00-00001-diff.csv000"


def _base(**kw):
    r = dict(file_path=SHIP, bill_to_nbr="B1", source_system="S1", file_nbr="F1")
    r.update(kw)
    return r


@pytest.fixture(scope="module")
def lookups(spark):
    customers = spark.createDataFrame([("C2", "B1", "S1"), ("C1", "B1", "S1")], "id string, cust_nbr string, source_system string")
    # Made-up secrets for the test.
    subs = spark.createDataFrame([("C1", "ShipmentUpdates", "fullPayload", "https://h", "s3cret", "r"),
                                  ("C1", "Milestone", "fullPayload", "https://h", "", "r")],
                                 "customer_id string, event_type string, preference string, endpoint string, "
                                 "shared_secret string, subscription_ref string")
    x12 = spark.createDataFrame([("PUP", "X1", "picked"), ("PUP", None, "a"), ("DEL", "X9", "delivered")],
                                "status_cd string, x12_cd string, x12_event_desc string")
    return customers, subs, x12


def _msgs(spark, lookups, rows, kind="shipment-info"):
    customers, subs, x12 = lookups
    df = M.kind_messages(_feed(spark, rows), customers, subs, kind, x12 if kind == "shipment-milestone" else None)
    return {(r.message_kind, r.id): json.loads(r.body) for r in df.collect()}


def test_only_new_gives_full_only_and_only_old_gives_nothing(spark, lookups):
    got = _msgs(spark, lookups, [_base(line_no=1, id="a", record_type="NEW", file_nbr="F1"),
                                 _base(line_no=2, id="b", record_type="OLD", file_nbr="F2")])
    assert set(got) == {("FULL", "a")}
    assert got[("FULL", "a")]["customer_id"] == "C1"  # smallest matching id
    assert got[("FULL", "a")]["remarks"] == "NA"


def test_single_diff_is_last_step_not_net_change(spark, lookups):
    got = _msgs(spark, lookups, [
        _base(line_no=1, id="o", record_type="OLD", pieces="1", event_date="2026-04-02 00:00:00.000"),
        _base(line_no=2, id="n1", record_type="NEW", pieces="2", event_date="2026-04-01 00:00:00.000"),
        _base(line_no=3, id="n2", record_type="NEW", pieces="3", event_date="2026-04-01 01:00:00.000")])
    diff = got[("DIFF", "n2")]
    assert diff["changes"] == {"id": {"old": "n1", "new": "n2"}, "event_date": {
        "old": "2026-04-01 00:00:00.000", "new": "2026-04-01 01:00:00.000"}, "pieces": {"old": "2", "new": "3"}}


def test_repeated_ids_collapse_to_last_values(spark, lookups):
    got = _msgs(spark, lookups, [_base(line_no=1, id="a", record_type="NEW", pieces="1"),
                                 _base(line_no=2, id="b", record_type="NEW", pieces="5"),
                                 _base(line_no=3, id="a", record_type="NEW", pieces="9")])
    assert got[("FULL", "a")]["pieces"] == "9"
    assert len([k for k in got if k[0] == "FULL"]) == 2


def test_dropped_rows(spark, lookups):
    got = _msgs(spark, lookups, [_base(line_no=1, id="a", record_type="NEW", bill_to_nbr=""),
                                 _base(line_no=2, id="b", record_type="NEW", bill_to_nbr=None),
                                 _base(line_no=3, id="c", record_type="new"),
                                 _base(line_no=4, id="d", record_type="NEW", bill_to_nbr="ZZ"),
                                 _base(line_no=5, id="e", record_type="NEW",
                                       file_path="in/uat-shipment-info-20260401T0000-p00-00001-diff.csv000")])
    assert got == {}


def test_milestone_history_and_x12(spark, lookups):
    rows = [dict(file_path=MILE, bill_to_nbr="B1", source_system="S1", file_nbr="F1", line_no=1, id="o",
                 record_type="OLD", order_status="ZZZ", event_date="2026-04-01 00:00:00.000"),
            dict(file_path=MILE, bill_to_nbr="B1", source_system="S1", file_nbr="F1", line_no=2, id="n",
                 record_type="NEW", order_status="PUP", event_date="2026-04-02 00:00:00.000"),
            dict(file_path=MILE, bill_to_nbr="B1", source_system="S1", file_nbr="F1", line_no=3, id="n",
                 record_type="NEW", order_status="PUP", event_date="2026-04-02 00:00:00.000"),
            dict(file_path=MILE, bill_to_nbr="B1", source_system="EE", file_nbr="F1", line_no=4, id="x",
                 record_type="NEW", order_status="DEL", event_date="2026-04-03 00:00:00.000")]
    customers, subs, x12 = lookups
    df = M.kind_messages(_feed(spark, rows), customers, subs, "shipment-milestone", x12)
    assert df.where("message_kind = 'FULL'").count() == 2  # no collapsing; EE dropped
    got = _msgs(spark, lookups, rows, "shipment-milestone")
    changes = got[("DIFF", "n")]["changes"]
    assert len(changes) == 2 and changes[1] == {}
    assert changes[0]["x12_cd"] == {"new": "X1"}  # gained match: no old
    assert changes[0]["record_type"] == {"old": "OLD", "new": "NEW"}


def test_all_messages_one_pass_matches_oracle(tables):
    sdf, py = tables
    got = _spark_messages(M.all_messages(sdf["feed_rows"], sdf["x12_codes"], sdf["customer_map"],
                                         sdf["subscriptions"]))
    want = []
    for kind in B.KIND_COLUMNS:
        want += B.messages(py["feed_rows"], py["customer_map"], py["subscriptions"], kind,
                           py["x12_codes"] if kind == "shipment-milestone" else None)
    assert got == sorted(want)


def test_changed_cells_read_the_feed_once(spark, capsys):
    jobs.milestone_diff_cells(spark, data_dir("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("feed_rows.parquet") == 1
