"""Shipment status dictionary: code, description and stop (1 pick-up side, 2 delivery side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 status codes with their description and stop sequence, as the status
# feed defines them.
STATUS_CODES = [
    ("APU", "PICK UP ATTEMPT", 1),
    ("SER", "SHIPMENT EN ROUTE", 1),
    ("COB", "INTRANSIT", 1),
    ("AAG", "ARRIVED AT DESTINATION GATEWAY", 2),
    ("REF", "SHIPMENT REFUSED", 1),
    ("APL", "ONSITE", 1),
    ("WEB", "NEW WEB SHIPMENT", 1),
    ("AAO", "ARRIVED AT OMNI DESTINATION", 2),
    ("AAD", "ARRIVED AT DESTINATION", 2),
    ("SOS", "EMERGENCY WEATHER DELAY", 1),
    ("SDE", "SHIPMENT DELAYED", 1),
    ("DGW", "SHIPMENT DEPARTED GATEWAY", 1),
    ("TTC", "LOADED", 1),
    ("NEW", "NEW SHIPMENT", 1),
    ("SRS", "SHIPMENT RETURNED TO SHIPPER", 1),
    ("TPC", "TRANSFER TO PARTNER CARRIER", 1),
    ("PUP", "PICKED UP", 1),
    ("OFD", "OUT FOR DELIVERY", 2),
    ("CAN", "CANCELLED", 1),
    ("OSD", "SHIPMENT DAMAGED", 1),
    ("RCS", "RECONSIGNED", 1),
    ("ADL", "DELIVERY ATTEMPTED", 2),
    ("LOD", "LOADED", 1),
    ("DEL", "DELIVERED", 2),
    ("ED", "ESTIMATED DELIVERY", 2),
    ("APD", "DELIVERY APPOINTMENT SCHEDULED", 2),
    ("DAR", "DELIVERY APPOINTMENT REQUESTED", 2),
    ("HAW", "HELD AT WAREHOUSE", 2),
    ("DAS", "DELIVERY APPOINTMENT SECURED", 2),
]

KNOWN_CODES = [c for c, _, _ in STATUS_CODES]
STOP1_CODES = [c for c, _, s in STATUS_CODES if s == 1]
STOP2_CODES = [c for c, _, s in STATUS_CODES if s == 2]


def stop_of(code: Column) -> Column:
    """1 or 2 for a known code (exact, case-sensitive), else null."""
    return F.when(code.isin(STOP1_CODES), F.lit(1)).when(code.isin(STOP2_CODES), F.lit(2))


def description_of(code: Column) -> Column:
    pairs = []
    for c, d, _ in STATUS_CODES:
        pairs += [F.lit(c), F.lit(d)]
    return F.try_element_at(F.create_map(*pairs), code)


def is_known(code: Column) -> Column:
    return code.isin(KNOWN_CODES)
