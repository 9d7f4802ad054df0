"""Jobs built on the messages and the ledger, against the row-by-row oracles."""

import json
import math
from collections import Counter, defaultdict

import pytest

from cargolens import jobs
from tests.brute import messages as BM
from tests.brute import tracking as BT
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_messages import _records

MSG_TABLES = ["feed_rows", "customer_map", "subscriptions", "x12_codes"]
TRK_TABLES = ["milestone_changes", "order_headers", "shippers", "consignees", "entitlements", "event_types",
              "subscriptions", "api_keys"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    d = data_dir(request.param)
    return d, {n: _records(f"{d}/{n}.parquet") for n in set(MSG_TABLES + TRK_TABLES)}


def _all_messages(py):
    out = []
    for kind in BM.KIND_COLUMNS:
        out += [(kind,) + m for m in BM.messages(py["feed_rows"], py["customer_map"], py["subscriptions"], kind,
                                                 py["x12_codes"] if kind == "shipment-milestone" else None)]
    return out


def test_publish_batches(spark, scale):
    d, py = scale
    per = defaultdict(lambda: [0, 0])
    for m in _all_messages(py):
        per[m[1]][0 if m[2] == "FULL" else 1] += 1
    want = []
    for f, (full, diff) in per.items():
        total = full + diff
        pages = math.ceil(total / 20)
        want.append((f, full, diff, pages, total - (pages - 1) * 20, full // 20 + 1 if diff else None, total))
    assert_same_rows([tuple(r) for r in jobs.publish_batches(spark, d).collect()], want, "publish_batches")


def test_customer_change_digest(spark, scale):
    d, py = scale
    groups = defaultdict(lambda: [0, 0, set(), 0])
    for kind, path, mk, mid, fnbr, cid, body, sig in _all_messages(py):
        day = [p for p in path.rsplit("/", 1)[1].split("-") if "T" in p][0][:8]
        key = (cid, f"{day[:4]}-{day[4:6]}-{day[6:]}", BM.EVENT_TYPE[kind])
        g = groups[key]
        if mk == "FULL":
            g[0] += 1
        else:
            g[1] += 1
            ch = json.loads(body)["changes"]
            g[3] += sum(len(c) for c in ch) if isinstance(ch, list) else len(ch)
        g[2].add(fnbr)
    want = [(k[0], k[1], k[2], v[0], v[1], len(v[2]), v[3]) for k, v in groups.items()]
    got = [(r.customer_id, str(r.day), r.event_type, r.full, r.diff, r.shipments, r.changed_fields)
           for r in jobs.customer_change_digest(spark, d).collect()]
    assert sorted(got) == sorted(want)


def test_field_change_hotspots(spark, scale):
    d, py = scale
    want = []
    for kind in BM.KIND_COLUMNS:
        x12 = py["x12_codes"] if kind == "shipment-milestone" else None
        rows = BM.kind_rows(py["feed_rows"], py["customer_map"], kind, x12)
        changes, ships, n_steps = Counter(), defaultdict(set), 0
        for path, rs in rows.items():
            for fnbr, pairs in BM.steps_of(rs, kind).items():
                use = pairs if kind == "shipment-milestone" else pairs[-1:]
                for o, n in use:
                    n_steps += 1
                    for f in BM.diff(o, n):
                        changes[f] += 1
                        ships[f].add(fnbr)
        want += [(kind, f, c, len(ships[f]), c / n_steps) for f, c in changes.items()]
    assert_same_rows([tuple(r) for r in jobs.field_change_hotspots(spark, d).collect()], want, "hotspots")


def test_ledger_reports(spark, scale):
    d, py = scale
    ledger = BT.ledger(py["milestone_changes"], py["order_headers"], py["shippers"], py["consignees"],
                       py["entitlements"])
    reasons = defaultdict(lambda: [set(), set()])
    for lid, r in ledger.items():
        if r["delivery_status"] == "Error":
            for e in r["errors"]:
                reasons[e][0].add(lid)
                reasons[e][1].add(r["order_no"])
    want = [(k, len(v[0]), len(v[1]), len(v[0]) / len(ledger)) for k, v in reasons.items()]
    assert_same_rows([tuple(r) for r in jobs.tracking_error_breakdown(spark, d).collect()], want, "breakdown")
    # process state: one row per distinct event id
    seen, want_state = set(), []
    for c in py["milestone_changes"]:
        if c["event_id"] in seen:
            continue
        seen.add(c["event_id"])
        g = {f: BT.s_field(c["new_image"], f) for f in ("FK_OrderStatusId", "EventDateTime", "ProcessState", "UUid")}
        elig = (g["FK_OrderStatusId"] or "") in BT.STATUS and (g["EventDateTime"] or "") != BT.SENTINEL \
            and g["ProcessState"] == "Not Processed"
        lid = (g["UUid"] or c["event_id"]) if elig else None
        final = g["ProcessState"]
        if elig:
            final = "Processed" if ledger[lid]["delivery_status"] == "Pending" else "Pending"
        want_state.append((c["event_id"], g["ProcessState"], final, lid))
    assert_same_rows([tuple(r) for r in jobs.process_state_log(spark, d).collect()], want_state, "state")


def test_subscriber_reach(spark, scale):
    d, py = scale
    msgs = _all_messages(py)
    prefs = defaultdict(set)
    counts = Counter()
    for s in py["subscriptions"]:
        if s["preference"] in ("fullPayload", "Change"):
            counts[(s["event_type"], s["preference"])] += 1
            prefs[(s["event_type"], s["preference"])].add(s["customer_id"])
    deliveries = jobs.tracking_deliveries(spark, d).count()
    want = []
    types = {e["event_type"] for e in py["event_types"]}
    for (et, pref), n in counts.items():
        if et not in types:
            continue
        full = sum(1 for m in msgs if BM.EVENT_TYPE[m[0]] == et and m[2] == "FULL" and pref == "fullPayload"
                   and m[5] in prefs[(et, pref)])
        diff = sum(1 for m in msgs if BM.EVENT_TYPE[m[0]] == et and m[2] == "DIFF" and pref == "Change"
                   and m[5] in prefs[(et, pref)])
        if et == "ShipmentAndMilestone":
            full = deliveries if pref == "fullPayload" else 0
        want.append((et, pref, n, full, diff))
    assert_same_rows([tuple(r) for r in jobs.subscriber_reach(spark, d).collect()], want, "reach")
