"""The replayed request log against a plain loop over the requests. All requests are made up for the tests."""

import json
import random
from datetime import datetime, timedelta
from urllib.parse import urlsplit

import pytest

from cargolens import jobs
from cargolens.plans import subscriptions as sub
from cargolens.tables import read_table
from tests.conftest import data_dir


def loop(requests, keys, subs, types):
    """Apply the requests one after the other: outcomes, subscriptions, event types."""
    customers = {k["api_key"]: k["customer_id"] for k in keys}
    table = {(s["customer_id"], s["event_type"]): (s["preference"], s["endpoint"], None) for s in subs}
    known, outcomes = {t["event_type"] for t in types}, {}
    for r in sorted(requests, key=lambda r: (r["received_at"], r["request_id"])):
        route = r["http_method"], r["resource_path"]
        if route not in (("POST", "/webhook"), ("DELETE", "/webhook"), ("POST", "/events")):
            continue
        who = customers.get(r["api_key"])
        try:
            body = json.loads(r["body"] or "")
        except ValueError:
            body = None
        body = body if isinstance(body, dict) else {}
        kind, url = body.get("EventType"), body.get("Endpoint")
        try:
            https = isinstance(url, str) and urlsplit(url).scheme == "https" and bool(urlsplit(url).hostname)
        except ValueError:
            https = False
        valid = isinstance(kind, str) and (route[1] == "/events" or https)
        if route == ("POST", "/webhook"):
            valid = valid and isinstance(body.get("SharedSecret"), str) and body.get("Preference") in ("fullPayload", "Change")
        if who is None or (route[1] == "/events" and who != "admin"):
            status = 403
        elif not valid:
            status = 400
        elif route[1] == "/events":
            status = 409 if kind in known else 200
            known.add(kind)
        elif route[0] == "DELETE":
            status = 200 if table.pop((who, kind), None) else 404
        elif (who, kind) in table or kind not in known:
            status = 400
        else:
            status, table[who, kind] = 200, (body["Preference"], url, r["request_id"])
        outcomes[r["request_id"]] = status
    return outcomes, {(*k, *v) for k, v in table.items()}, known


def check(requests, keys, subs, types):
    want = loop(*([r.asDict() for r in t.collect()] for t in (requests, keys, subs, types)))
    outcomes, table, registry = sub.replay_requests(requests, keys, subs, types)
    assert {r.request_id: r.http_status for r in outcomes.collect()} == want[0]
    got = table.select("customer_id", "event_type", "preference", "endpoint", "request_id").collect()
    assert len(got) == len(want[1]) and set(map(tuple, got)) == want[1]
    assert {r.event_type for r in registry.collect()} == want[2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_a_loop(spark, scale):
    check(*(read_table(spark, data_dir(scale), n) for n in ("api_requests", "api_keys", "subscriptions", "event_types")))


def test_replay_of_busy_subscriptions(spark):
    rnd, start = random.Random(4), datetime(2026, 3, 1)
    rows = []
    for i in range(1500):
        kind = rnd.choice(["Milestone", "New1", "New2"])
        method, path = rnd.choice([("POST", "/webhook")] * 5 + [("DELETE", "/webhook")] * 4 + [("GET", "/events")])
        body = json.dumps({"EventType": kind, "Endpoint": "https://a.example/x", "SharedSecret": f"made-up-{i}", "Preference": "Change"})
        key = rnd.choice(["k1", "k2", "k1", None])
        if i in (400, 900, 950):
            method, path, key, body = "POST", "/events", "k0", json.dumps({"EventType": "New1" if i == 400 else "New2"})
        if i % 50 == 7:
            body = body.replace("{", '{"EventType": "Other", ', 1)  # the last of two equal keys counts
        rows.append((i, start + timedelta(hours=i // 4), key, method, path, body))
    requests = spark.createDataFrame(rows, "request_id long, received_at timestamp, api_key string, http_method string, "
                                           "resource_path string, body string")
    keys = spark.createDataFrame([("k0", "admin"), ("k1", "C1"), ("k2", "C2")], "api_key string, customer_id string")
    subs = spark.createDataFrame([("C1", "Milestone", "Change", "https://b.example", "made-up", "s1"), ("C3", "Gone", None, None, None, None)],
                                 "customer_id string, event_type string, preference string, endpoint string, shared_secret string, "
                                 "subscription_ref string")
    types = spark.createDataFrame([("Milestone", "a", "b", "c", "d")], "event_type string, event_topic_ref string, "
                                  "event_topic_name string, full_topic_ref string, full_topic_name string")
    check(requests, keys, subs, types)


def test_the_job_stores_both_tables_and_shows_no_secret(spark, tmp_path):
    df = jobs.subscription_replay(spark, data_dir("sf0.01"), str(tmp_path))
    assert df.columns == ["customer_id", "event_type", "preference", "endpoint", "topic_name", "request_id"]
    assert df.count() == read_table(spark, str(tmp_path), "subscriptions").count()
    assert read_table(spark, str(tmp_path), "event_types").count() >= 5
