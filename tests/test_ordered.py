"""Bucketed order operators against plain whole-key windows, with tiny buckets."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cargolens.operators import ordered as O


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rnd.choice(["a", "b", None])
        v = None if rnd.random() < 0.3 else float(rnd.randint(0, 50))
        rows.append((key, i, rnd.randint(0, 60), v))
    return spark.createDataFrame(rows, "k string, i long, t long, v double")


def _plain(df, expr, name):
    w = Window.partitionBy("k").orderBy("t", "i")
    return {r.i: r[name] for r in df.withColumn(name, expr(w)).collect()}


def test_carry_last_matches_window(data):
    got = O.carry_last(data.withColumn("b", F.floor(F.col("t") / 7).cast("long")), ["k"], "b",
                       [F.col("t"), F.col("i")], F.col("v"), "c")
    want = _plain(data, lambda w: F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)), "c")
    assert {r.i: r.c for r in got.collect()} == want


def test_carry_last_strict_and_next(data):
    d = data.withColumn("b", F.floor(F.col("t") / 5).cast("long"))
    got = O.carry_last(d, ["k"], "b", [F.col("t"), F.col("i")], F.col("v"), "c", include_current=False)
    want = _plain(data, lambda w: F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)), "c")
    assert {r.i: r.c for r in got.collect()} == want
    got = O.carry_next(d, ["k"], "b", [F.col("t"), F.col("i")], F.col("v"), "c")
    want = _plain(data, lambda w: F.first("v", True).over(w.rowsBetween(0, Window.unboundedFollowing)), "c")
    assert {r.i: r.c for r in got.collect()} == want


def test_positions_rolling_running(data):
    d = data.withColumn("b", F.floor(F.col("t") / 9).cast("long"))
    got = O.row_positions(d, ["k"], "b", [F.col("t"), F.col("i")], "p")
    want = _plain(data, lambda w: F.row_number().over(w) - 1, "p")
    assert {r.i: r.p for r in got.collect()} == want
    got = O.rolling_rows(d, ["k"], "b", [F.col("t"), F.col("i")], 5, {"m": F.avg("v"), "c": F.count("v")}, chunk=7)
    want = _plain(data, lambda w: F.avg("v").over(w.rowsBetween(-4, 0)), "m")
    got_m = {r.i: r.m for r in got.collect()}
    assert got_m.keys() == want.keys()
    for k, v in want.items():
        assert got_m[k] == pytest.approx(v) if v is not None else got_m[k] is None
    got = O.rolling_rows(d, ["k"], "b", [F.col("t"), F.col("i")], 3, {"c": F.max("i")}, chunk=7, after=2)
    assert {r.i: r.c for r in got.collect()} == _plain(data, lambda w: F.max("i").over(w.rowsBetween(-2, 2)), "c")
    for fn, agg in (("sum", F.sum), ("max", F.max), ("count", F.count)):
        got = O.running(d, ["k"], "b", [F.col("t"), F.col("i")], F.col("v"), fn, "r")
        want = _plain(data, lambda w: F.when(F.col("v").isNotNull(), agg("v").over(w.rowsBetween(Window.unboundedPreceding, 0))), "r")
        assert {r.i: r.r for r in got.collect()} == want, fn


def test_asof_backward_forward_nearest(spark):
    base = dt.datetime(2026, 1, 1)
    left = spark.createDataFrame([("k", base + dt.timedelta(days=d), f"l{d}") for d in (1, 5, 10)],
                                 "k string, lt timestamp, left_val string")
    right = spark.createDataFrame([("k", base + dt.timedelta(days=d), d, f"r{d}") for d in (1, 2, 3, 6, 7)],
                                  "k string, rt timestamp, n int, right_val string")
    def run(direction, exact=True):
        out = O.asof_join(left, right, ["k"], "lt", "rt", ["rt", "right_val"], direction, exact, ["n"],
                          bucket_seconds=2 * 86400)
        return [r.right_right_val for r in out.orderBy("lt").collect()]
    assert run("backward") == ["r1", "r3", "r7"]
    assert run("backward", exact=False) == [None, "r3", "r7"]
    assert run("forward") == ["r1", "r6", None]
    assert run("nearest") == ["r1", "r6", "r7"]


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    pts = [("k" if i % 2 else "j", i, base + dt.timedelta(hours=rnd.randint(0, 200))) for i in range(60)]
    ivs = []
    for n in range(25):
        s = base + dt.timedelta(hours=rnd.randint(0, 200))
        ivs.append(("k" if n % 3 else "j", n, s, s + dt.timedelta(hours=rnd.randint(0, 60))))
    p = spark.createDataFrame(pts, "key string, pid int, t timestamp")
    iv = spark.createDataFrame(ivs, "key string, iid int, s timestamp, e timestamp")
    for closed in ("right", "left", "both", "neither"):
        got = sorted((r.pid, r.iid) for r in O.interval_join(p, iv, ["key"], "t", "s", "e", closed,
                                                              bucket_seconds=86_400).collect())
        want = sorted((a[1], b[1]) for a in pts for b in ivs if a[0] == b[0] and (
            (a[2] > b[2] if closed in ("right", "neither") else a[2] >= b[2])
            and (a[2] < b[3] if closed in ("left", "neither") else a[2] <= b[3])))
        assert got == want, closed
