"""Row-by-row implementation of the feed-to-message rules, for small inputs only."""

from __future__ import annotations

import hashlib
import hmac
import json
import re
from collections import OrderedDict, defaultdict
from datetime import datetime

KIND_COLUMNS = {
    "shipment-info": ["id", "file_nbr", "bill_to_nbr", "source_system", "record_type", "event_date", "house_bill",
                      "shipper_name", "consignee_name", "origin_city", "dest_city", "pieces", "weight_lb",
                      "service_level", "eta_date", "remarks"],
    "customer-invoices": ["id", "file_nbr", "bill_to_nbr", "source_system", "record_type", "event_date",
                          "house_bill", "invoice_nbr", "invoice_total", "currency", "remarks"],
    "shipment-milestone": ["id", "file_nbr", "bill_to_nbr", "source_system", "record_type", "event_date",
                           "order_status", "house_bill", "shipper_name", "consignee_name", "origin_city",
                           "dest_city", "pieces", "weight_lb", "service_level", "remarks"],
}
EVENT_TYPE = {"shipment-info": "ShipmentUpdates", "customer-invoices": "CustomerInvoices",
              "shipment-milestone": "Milestone"}


def topic_of(path):
    name = path.rsplit("/", 1)[1] if "/" in path else None
    if name is None or not name.startswith("prod-") or "-diff.csv000" not in name:
        return None
    return name[len("prod-"):].split("-diff.csv000")[0]


def kind_of(path):
    t = topic_of(path)
    if t is None:
        return None
    for k in KIND_COLUMNS:
        if k in t:
            return k
    return None


def parse_ts(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?", s):
        return None
    try:
        return datetime.strptime(s, "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def order_key(r):
    ts = parse_ts(r["event_date"])
    return (0, datetime.min, r["_pos"]) if ts is None else (1, ts, r["_pos"])


def dumps(obj):
    return json.dumps(obj, separators=(",", ":"), ensure_ascii=False)


def kind_rows(feed, customers, kind, x12=None, with_subscription_filter=True):
    """Accepted rows per file, after filters, null fill, lookups and id collapsing."""
    cols = KIND_COLUMNS[kind]
    cust = defaultdict(list)
    for c in customers:
        if c["cust_nbr"] is not None and c["source_system"] is not None:
            cust[(c["cust_nbr"], c["source_system"])].append(c["id"])
    xl = defaultdict(list)
    for x in (x12 or []):
        xl[x["status_cd"]].append(x)
    files = defaultdict(list)
    for r in feed:
        if kind_of(r["file_path"]) == kind:
            files[r["file_path"]].append(r)
    out = {}
    for path, rows in files.items():
        rows = sorted(rows, key=lambda r: r["line_no"])
        acc = []
        for r in rows:
            if not r["bill_to_nbr"]:
                continue
            if kind == "shipment-milestone" and r["source_system"] == "EE":
                continue
            if r["record_type"] not in ("OLD", "NEW"):
                continue
            row = OrderedDict((c, "NA" if r[c] is None else r[c]) for c in cols)
            row["_pos"] = r["line_no"]
            if kind == "shipment-milestone":
                cands = xl.get(row["order_status"], [])
                if cands:
                    best = min(cands, key=lambda x: (x["x12_cd"] is None, x["x12_cd"] or "",
                                                     x["x12_event_desc"] is None, x["x12_event_desc"] or ""))
                    row["x12_cd"] = best["x12_cd"]
                    row["x12_event_desc"] = best["x12_event_desc"]
            ids = cust.get((row["bill_to_nbr"], row["source_system"]))
            if not ids:
                continue
            row["customer_id"] = min(ids)
            acc.append(row)
        if kind != "shipment-milestone":
            collapsed = []
            for rt in ("OLD", "NEW"):
                seen = OrderedDict()
                for row in acc:
                    if row["record_type"] != rt:
                        continue
                    if row["id"] in seen:
                        first = seen[row["id"]]["_pos"]
                        seen[row["id"]] = OrderedDict(row)
                        seen[row["id"]]["_pos"] = first
                    else:
                        seen[row["id"]] = row
                collapsed += list(seen.values())
            acc = collapsed
        out[path] = acc
    return out


def steps_of(rows, kind):
    """Per file_nbr: list of (older, newer) pairs in step order."""
    by = defaultdict(lambda: {"OLD": [], "NEW": []})
    for r in rows:
        by[r["file_nbr"]][r["record_type"]].append(r)
    res = {}
    for fnbr, g in by.items():
        if not g["OLD"] or not g["NEW"]:
            continue
        old = max(g["OLD"], key=order_key)
        news = sorted(g["NEW"], key=order_key)
        pairs = [(old if i == 0 else news[i - 1], n) for i, n in enumerate(news)]
        res[fnbr] = pairs
    return res


def fields_of(row):
    return [k for k in row if not k.startswith("_")]


def diff(older, newer):
    d = OrderedDict()
    for f in fields_of(newer):
        nv, ov = newer.get(f), older.get(f)
        if nv is not None and ov != nv:
            d[f] = OrderedDict(([("old", ov)] if ov is not None else []) + [("new", nv)])
    return d


def messages(feed, customers, subs, kind, x12=None):
    secrets = {}
    for s in subs:
        if s["event_type"] == EVENT_TYPE[kind]:
            cur = secrets.get(s["customer_id"])
            if s["shared_secret"] is not None and (cur is None or s["shared_secret"] < cur):
                secrets[s["customer_id"]] = s["shared_secret"]
    out = []
    for path, rows in kind_rows(feed, customers, kind, x12).items():
        msgs = []
        for r in rows:
            if r["record_type"] == "NEW":
                body = OrderedDict((k, v) for k, v in r.items() if not k.startswith("_"))
                body["SNS_FLAG"] = "FULL"
                body["published"] = False
                msgs.append(("FULL", r["id"], r["file_nbr"], r["customer_id"], dumps(body)))
        for fnbr, pairs in steps_of(rows, kind).items():
            last = pairs[-1][1]
            if kind == "shipment-milestone":
                changes = [diff(o, n) for o, n in pairs]
            else:
                changes = diff(*pairs[-1])
            body = OrderedDict([("id", last["id"]), ("file_nbr", fnbr), ("customer_id", last["customer_id"]),
                                ("changes", changes), ("SNS_FLAG", "DIFF"), ("published", False)])
            msgs.append(("DIFF", last["id"], fnbr, last["customer_id"], dumps(body)))
        for mk, mid, fnbr, cid, body in msgs:
            if cid in secrets:
                sig = hmac.new(secrets[cid].encode(), body.encode(), hashlib.sha256).hexdigest()
                out.append((path, mk, mid, fnbr, cid, body, sig))
    return out


def milestone_cells(feed, customers, x12):
    out = []
    for path, rows in kind_rows(feed, customers, "shipment-milestone", x12).items():
        for fnbr, pairs in steps_of(rows, "shipment-milestone").items():
            cid = pairs[-1][1]["customer_id"]
            for i, (o, n) in enumerate(pairs, start=1):
                for f, e in diff(o, n).items():
                    out.append((path, fnbr, cid, i, f, e.get("old"), e["new"]))
    return out
