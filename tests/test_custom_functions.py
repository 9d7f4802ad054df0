"""Jobs that run caller-supplied functions, and lookup reads, against plain Python."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cargolens import jobs
from cargolens.operators import udf as U
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _ordered(rows):
    return sorted(rows, key=repr)


def test_row_function_sees_every_row(spark, folder):
    want = [(r["file_path"], r["line_no"], r["shipper_name"] and r["shipper_name"].strip().title(),
             None if r["remarks"] is None else len(r["remarks"]),
             None if r["remarks"] is None else len(r["remarks"].split())) for r in _rows(folder, "feed_rows")]
    assert _ordered(tuple(r) for r in jobs.apply_rows_udf(spark, folder).collect()) == _ordered(want)


def test_chained_functions_run_over_each_shipment_of_a_file(spark):
    d = data_dir("sf0.001")
    groups = defaultdict(list)
    for r in _rows(d, "feed_rows"):
        if r["file_nbr"] is not None:
            groups[r["file_path"], r["file_nbr"]].append(r)
    want = []
    for key, rows in groups.items():
        new = 0
        for r in sorted(rows, key=lambda r: r["line_no"]):
            new += r["record_type"] == "NEW"
            want.append((*key, r["line_no"], r["record_type"], new))
    got = jobs.apply_groups_udf(spark, d).collect()
    assert _ordered((r.file_path, r.file_nbr, r.line_no, r.record_type, r.new_so_far) for r in got) == _ordered(want)
    before = {}
    for r in sorted(got, key=lambda r: (r.file_path, r.file_nbr, r.line_no)):
        last = before.get((r.file_path, r.file_nbr))
        gap = None if last is None or r.weight is None else r.weight - last
        assert r.weight_delta == (gap if gap is None else pytest.approx(gap))
        before[r.file_path, r.file_nbr] = r.weight


def test_groups_arrive_whole_and_in_order_however_batches_are_cut(spark):
    rows = [(k, i) for k, n in (("a", 7), ("b", 1), (None, 5), ("c", 2)) for i in reversed(range(n))]

    def listed(t):
        return pa.table({"k": t.column("k")[:1], "seen": pa.array([t.column("i").to_pylist()], pa.list_(pa.int64()))})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = U.apply_groups(spark.createDataFrame(rows, "k string, i long"), ["k"], listed, "k string, seen array<long>",
                             arrow=True, order="i").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert _ordered((r.k, r.seen) for r in got) == _ordered([("a", [*range(7)]), ("b", [0]), (None, [*range(5)]), ("c", [0, 1])])


def test_reducer_sees_all_changes_of_an_order(spark):
    d = data_dir("sf0.001")
    got = jobs.apply_aggregate_udf(spark, d).collect()
    arrived = {r["event_id"]: r["arrival_ts"].timestamp() for r in _rows(d, "milestone_changes")}
    orders = defaultdict(list)
    for r in got:
        orders[r.order_no].append(r)
    assert len(orders) > 1
    for rows in orders.values():
        times = sorted(arrived[r.event_id] for r in rows)
        gaps = sorted(b - a for a, b in zip(times, times[1:]))
        middle = (gaps[(len(gaps) - 1) // 2] + gaps[len(gaps) // 2]) / 2 if gaps else None
        expected = middle if middle is None else pytest.approx(middle, abs=1e-5)
        assert all(r.median_gap_seconds == expected for r in rows)
        assert all(0 <= r.statuses_last3 <= min(3, len(rows)) for r in rows)


def test_lookups_hold_what_the_feed_needs(spark, folder):
    feed = _rows(folder, "feed_rows")
    customers = {(r["bill_to_nbr"], r["source_system"]) for r in feed}
    statuses = {r["order_status"] for r in feed}
    want = [("customer_map", r["cust_nbr"], r["source_system"], r["id"], None) for r in _rows(folder, "customer_map")
            if None not in (r["cust_nbr"], r["source_system"]) and (r["cust_nbr"], r["source_system"]) in customers]
    want += [("x12_codes", r["status_cd"], None, r["x12_cd"], r["x12_event_desc"]) for r in _rows(folder, "x12_codes")
             if r["status_cd"] is not None and r["status_cd"] in statuses]
    assert _ordered(tuple(r) for r in jobs.lookup_reads(spark, folder).collect()) == _ordered(want)
