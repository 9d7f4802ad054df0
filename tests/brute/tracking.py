"""Row-by-row implementation of the change-to-ledger rules, for small inputs only."""

from __future__ import annotations

import json
from collections import defaultdict

STATUS = {
    "APU": ("PICK UP ATTEMPT", 1), "SER": ("SHIPMENT EN ROUTE", 1), "COB": ("INTRANSIT", 1),
    "AAG": ("ARRIVED AT DESTINATION GATEWAY", 2), "REF": ("SHIPMENT REFUSED", 1), "APL": ("ONSITE", 1),
    "WEB": ("NEW WEB SHIPMENT", 1), "AAO": ("ARRIVED AT OMNI DESTINATION", 2),
    "AAD": ("ARRIVED AT DESTINATION", 2), "SOS": ("EMERGENCY WEATHER DELAY", 1),
    "SDE": ("SHIPMENT DELAYED", 1), "DGW": ("SHIPMENT DEPARTED GATEWAY", 1), "TTC": ("LOADED", 1),
    "NEW": ("NEW SHIPMENT", 1), "SRS": ("SHIPMENT RETURNED TO SHIPPER", 1),
    "TPC": ("TRANSFER TO PARTNER CARRIER", 1), "PUP": ("PICKED UP", 1), "OFD": ("OUT FOR DELIVERY", 2),
    "CAN": ("CANCELLED", 1), "OSD": ("SHIPMENT DAMAGED", 1), "RCS": ("RECONSIGNED", 1),
    "ADL": ("DELIVERY ATTEMPTED", 2), "LOD": ("LOADED", 1), "DEL": ("DELIVERED", 2),
    "ED": ("ESTIMATED DELIVERY", 2), "APD": ("DELIVERY APPOINTMENT SCHEDULED", 2),
    "DAR": ("DELIVERY APPOINTMENT REQUESTED", 2), "HAW": ("HELD AT WAREHOUSE", 2),
    "DAS": ("DELIVERY APPOINTMENT SECURED", 2),
}
SENTINEL = "1900-01-01 00:00:00.000"


def s_field(image, name):
    try:
        v = json.loads(image).get(name)
    except ValueError:
        return None
    if isinstance(v, dict) and "S" in v:
        return v["S"]
    return None


def _smallest(rows, cols):
    def key(r):
        return tuple(x for c in cols for x in (r[c] is None, r[c] or ""))
    return min(rows, key=key) if rows else None


def ledger(changes, headers, shippers, consignees, entitlements, retailer="dell"):
    best = {}
    for c in changes:
        g = {f: s_field(c["new_image"], f) or "" for f in
             ("FK_OrderNo", "FK_OrderStatusId", "EventDateTime", "ProcessState", "UUid")}
        if g["FK_OrderStatusId"] not in STATUS or g["EventDateTime"] == SENTINEL \
                or g["ProcessState"] != "Not Processed":
            continue
        lid = g["UUid"] or c["event_id"]
        if lid not in best or c["seq_nbr"] > best[lid][0]:
            best[lid] = (c["seq_nbr"], g)
    hdr = {str(h["order_no"]): h for h in headers}
    sh, co = defaultdict(list), defaultdict(list)
    for r in shippers:
        sh[str(r["order_no"])].append(r)
    for r in consignees:
        co[str(r["order_no"])].append(r)
    ent = defaultdict(list)
    for e in entitlements:
        ent[e["house_bill"]].append(e["customer_id"])
    out = {}
    for lid, (_, g) in best.items():
        o = g["FK_OrderNo"]
        h = hdr.get(o)
        s = _smallest(sh.get(o, []), ["ship_name", "ship_city", "ship_state", "ship_zip"])
        c = _smallest(co.get(o, []), ["con_name", "con_city", "con_state", "con_zip"])
        hb = h["house_bill"] if h else None
        ents = ent.get(hb) if hb is not None else None
        desc, stop = STATUS[g["FK_OrderStatusId"]]
        eta = h["eta_datetime"] if h else None

        def v(x):
            return "" if x is None else x
        origin = [v(s and s["ship_" + k]) for k in ("city", "state", "zip", "country")]
        dest = [v(c and c["con_" + k]) for k in ("city", "state", "zip", "country")]
        p = {"id": lid, "trackingNo": v(hb), "carrier": v(s and s["ship_name"]), "statusCode": g["FK_OrderStatusId"],
             "lastUpdateDate": g["EventDateTime"], "estimatedDeliveryDate": "NA" if eta == SENTINEL else v(eta),
             "identifier": "NA", "statusDescription": desc, "retailerMoniker": retailer}
        for pre, vals in (("origin", origin), ("dest", dest), ("event", origin if stop == 1 else dest)):
            for k, x in zip(("City", "State", "Zip", "CountryCode"), vals):
                p[pre + k] = x
        errors = [n for n, ok in (("header", h), ("shipper", s), ("consignee", c), ("entitlement", ents)) if not ok]
        errors += [k for k, x in p.items() if x == ""]
        ids = ",".join(sorted(x for x in (ents or []) if x is not None))
        out[lid] = dict(id=lid, order_no=o, tracking_no=p["trackingNo"], customer_ids=ids,
                        delivery_status="Error" if errors else "Pending", errors=sorted(errors),
                        payload=json.dumps(p, separators=(",", ":"), ensure_ascii=False))
    return out
