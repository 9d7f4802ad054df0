"""Change-to-ledger jobs against the row-by-row oracle."""

import pandas as pd
import pytest

from cargolens.plans import tracking as T
from cargolens.tables import read_table
from tests.brute import tracking as B
from tests.conftest import data_dir

NAMES = ["milestone_changes", "order_headers", "shippers", "consignees", "entitlements", "event_types",
         "subscriptions"]


def _records(path):
    df = pd.read_parquet(path)
    return [{k: (None if not isinstance(v, (list, dict)) and pd.isna(v) else v) for k, v in r.items()}
            for r in df.to_dict("records")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    d = data_dir(request.param)
    return {n: read_table(spark, d, n) for n in NAMES}, {n: _records(f"{d}/{n}.parquet") for n in NAMES}


def test_ledger_matches_oracle(tables):
    sdf, py = tables
    got = {r.id: r.asDict() for r in T.tracking_events(sdf["milestone_changes"], sdf["order_headers"],
                                                       sdf["shippers"], sdf["consignees"],
                                                       sdf["entitlements"]).collect()}
    want = B.ledger(py["milestone_changes"], py["order_headers"], py["shippers"], py["consignees"],
                    py["entitlements"])
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], k
    statuses = {r["delivery_status"] for r in want.values()}
    assert statuses == {"Pending", "Error"}


def test_deliveries_only_full_payload_subscribers(tables):
    sdf, py = tables
    ledger = T.tracking_events(sdf["milestone_changes"], sdf["order_headers"], sdf["shippers"],
                               sdf["consignees"], sdf["entitlements"])
    out = T.tracking_deliveries_from_ledger(ledger, sdf["event_types"], sdf["subscriptions"]).collect()
    subs = {(s["customer_id"]) for s in py["subscriptions"]
            if s["event_type"] == "ShipmentAndMilestone" and s["preference"] == "fullPayload"}
    want = set()
    for r in ledger.where("delivery_status = 'Pending'").collect():
        for c in {x.strip() for x in r.customer_ids.split(",") if x.strip()}:
            if c in subs:
                want.add((r.id, c))
    assert {(r.id, r.customer_id) for r in out} == want
    assert len(out) == len(want)


def test_retailer_must_be_named(spark, tables):
    sdf, _ = tables
    with pytest.raises(ValueError):
        T.tracking_events(sdf["milestone_changes"], sdf["order_headers"], sdf["shippers"], sdf["consignees"],
                          sdf["entitlements"], retailer="")
