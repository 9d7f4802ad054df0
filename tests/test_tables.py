"""General table operators on small frames, against plain Python."""

import datetime as dt
import json
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cargolens.operators import tables as T


def t(h):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)


@pytest.fixture(scope="module")
def frames(spark):
    left = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", None), (3, "c", 4.0)],
                                 "k int, s string, v double")
    right = spark.createDataFrame([(1, "x"), (None, "n"), (4, "y")], "k int, s string")
    return left, right


def test_equi_join_null_keys_and_suffixes(spark):
    l = spark.createDataFrame([(1, "a"), (None, "b")], "k int, s string")
    r = spark.createDataFrame([(1, "x"), (None, "y"), (5, "z")], "k int, s string")
    got = [(r.k, r.s_x, r.s_y) for r in T.equi_join(l, r, ["k"], "full").collect()]
    assert sorted(got, key=lambda x: (x[0] is None, x)) == [(1, "a", "x"), (5, None, "z"), (None, "b", "y")]
    inner = T.equi_join(l, r, ["k"], "inner", nulls_equal=False).collect()
    assert [(r.k, r.s_x) for r in inner] == [(1, "a")]


def test_audited_join_marker_and_validation(spark, frames):
    left, right = frames
    out = {(r.k, r._merge) for r in T.audited_join(left.select("k").distinct(), right.select("k"), ["k"]).collect()}
    assert out == {(1, "both"), (2, "left_only"), (3, "left_only"), (None, "right_only"), (4, "right_only")}
    with pytest.raises(ValueError):
        T.audited_join(left, right, ["k"], validate="1:1")


def test_patch_compare_and_sets(spark):
    a = spark.createDataFrame([(1, None, "p"), (2, "b", None)], "k int, x string, y string")
    b = spark.createDataFrame([(1, "A", "q"), (2, "B", "r")], "k int, x string, y string")
    assert sorted(tuple(r) for r in T.patch_table(a, b, ["k"]).collect()) == [(1, "A", "p"), (2, "b", "r")]
    assert sorted(tuple(r) for r in T.patch_table(a, b, ["k"], "overwrite").collect()) == [(1, "A", "q"), (2, "B", "r")]
    diffs = sorted(tuple(r) for r in T.compare_tables(a, b, ["k"]).collect())
    assert diffs == [(1, "x", None, "A"), (1, "y", "p", "q"), (2, "x", "b", "B"), (2, "y", None, "r")]
    x = spark.createDataFrame([(1,), (2,), (2,)], "v int")
    y = spark.createDataFrame([(2,), (3,)], "v int")
    ops = {op: sorted(r.v for r in T.set_ops(x, y, op).collect())
           for op in ("union", "intersection", "difference", "symmetric_difference")}
    assert ops == {"union": [1, 2, 3], "intersection": [2], "difference": [1], "symmetric_difference": [1, 3]}


def test_ordered_merge_carries_each_side(spark):
    l = spark.createDataFrame([("k", t(1), 1.0), ("k", t(5), 5.0)], "key string, ts timestamp, lv double")
    r = spark.createDataFrame([("k", t(3), 3.0)], "key string, ts timestamp, rv double")
    got = [(r.lv, r.rv) for r in T.ordered_merge(l, r, "ts", ["key"]).orderBy("ts").collect()]
    assert got == [(1.0, None), (1.0, 3.0), (5.0, 3.0)]


def test_grouping_operators(spark, frames):
    left, _ = frames
    g = {r.k: r for r in T.group_aggregate(left, ["k"], {"n": ("count", "v"), "s": ("sum", "v"), "p": ("prod", "v"),
                                                         "m": ("mean", "v"), "a": ("any", "v")}).collect()}
    assert (g[3].n, g[3].s, g[3].p, g[3].m, g[3].a) == (1, 4.0, 4.0, 4.0, True)
    f = {r.s: (r.n, r.is_mode) for r in T.frequencies(left, "s").collect()}
    assert f == {"c": (2, True), "a": (1, False), None: (1, False)}
    cd = {r.k: r.s_distinct for r in T.count_distinct(left, ["k"], "s", dropna=False).collect()}
    assert cd[2] == 1 and cd[3] == 1


def test_shift_fill_sequence_dedup(spark):
    rnd = random.Random(5)
    rows = [("hot" if i % 4 else "cold", i, None if rnd.random() < 0.4 else float(i)) for i in range(80)]
    df = spark.createDataFrame(rows, "k string, i long, v double").withColumn("b", F.floor(F.col("i") / 7).cast("long"))
    order = [F.col("i")]
    sh = {r.i: (r.v_shift, r.v_diff) for r in T.shift_diff(df, ["k"], "b", order, "v", 2).collect()}
    by_key = {}
    for k, i, v in rows:
        by_key.setdefault(k, []).append((i, v))
    for k, lst in by_key.items():
        for pos, (i, v) in enumerate(lst):
            prev = lst[pos - 2][1] if pos >= 2 else None
            assert sh[i][0] == prev
            assert sh[i][1] == (None if prev is None or v is None else v - prev)
    ff = {r.i: r.v for r in T.fill_gaps(df, ["k"], "b", order, "v", "ffill", limit=1).collect()}
    for k, lst in by_key.items():
        for pos, (i, v) in enumerate(lst):
            want = v if v is not None else (lst[pos - 1][1] if pos >= 1 else None)
            assert ff[i] == want
    sc = {r.k: (r.unique, r.monotonic) for r in T.sequence_checks(df, ["k"], "b", order, "i").collect()}
    assert sc == {"hot": (True, True), "cold": (True, True)}
    d = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "k int, o int")
    assert sorted(tuple(r) for r in T.deduplicate(d, ["k"], [F.col("o")], "last").collect()) == [(1, 2), (2, 3)]
    assert [tuple(r) for r in T.deduplicate(d, ["k"], [F.col("o")], "none").collect()] == [(2, 3)]


def test_reshaping(spark):
    df = spark.createDataFrame([("r1", "a", 1), ("r1", "b", 2), ("r2", "a", 3)], "i string, c string, v int")
    wide = {r.i: (r.a, r.b, r.All) for r in T.pivot_table(df, ["i"], "c", "v", "sum", ["a", "b"], True).collect()}
    assert wide == {"r1": (1, 2, 3), "r2": (3, None, 3), "All": (4, 2, 6)}
    binned = [r.v_bin for r in T.bin_values(df, "v", [0, 1, 2, 10]).orderBy("v").collect()]
    assert binned == [1, 2, 3]
    codes = {r.c: r.c_code for r in T.encode_categories(df, "c").collect()}
    assert codes == {"a": 0, "b": 1}
    oh = T.one_hot(df, "c", ["a", "b"]).orderBy("v").collect()
    assert [(r.c_a, r.c_b) for r in oh] == [(1, 0), (0, 1), (1, 0)]
    # Made-up nested records for the test.
    doc = json.dumps({"file_nbr": "9100042", "carrier": {"code": "QXT"},
                      "stops": [{"status": "PUP", "pieces": 14}, {"status": "OFD", "pieces": 13}]})
    j = spark.createDataFrame([(1, doc)], "id int, body string")
    flat = T.flatten_json(j, "body", "file_nbr string, carrier struct<code string>, "
                                     "stops array<struct<status string, pieces int>>", "stops")
    assert sorted((r.status, r.pieces) for r in flat.collect()) == [("OFD", 13), ("PUP", 14)]


def test_null_keys_are_one_group(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b"), (1, "a")], "k int, v string")
    assert [tuple(r) for r in T.deduplicate(df, ["k"], [F.col("v")], "none").collect()] == [(1, "a")]
    shares = {(r.k, r.v): (r.is_mode, round(r.share, 2)) for r in T.frequencies(df, "v", ["k"], True).collect()}
    assert shares == {(None, "a"): (True, 0.67), (None, "b"): (False, 0.33), (1, "a"): (True, 1.0)}


def test_ordering_and_sampling(spark):
    df = spark.createDataFrame([(i, i % 5, "g%d" % (i % 3)) for i in range(30)], "i int, v int, g string")
    assert T.top_k(df, 3, "v", keep="all").count() == 6
    assert sorted(r.i for r in T.top_k(df, 3, "v", tiebreak=["i"]).collect()) == [4, 9, 14]
    s = T.group_slice(df, ["g"], [F.col("i")], head=2, tail=1)
    assert s.count() == 9
    sg = T.sample_groups(df, ["g"], n=4, seed=3, key=["i"]).groupBy("g").count().collect()
    assert all(r["count"] == 4 for r in sg)
    ev = spark.createDataFrame([(t(0),), (t(0),), (t(3),)], "ts timestamp")
    res = T.resample(ev, "ts", "hour", {"n": F.count(F.lit(1))}).orderBy("ts_hour").collect()
    assert [r.n for r in res] == [2, None, None, 1]


def test_rolling_weighted_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [("hot" if i % 4 else "cold", i, None if rnd.random() < 0.25 else float(rnd.randint(0, 9))) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, i long, v double").withColumn("b", F.floor(F.col("i") / 6).cast("long"))
    w = [1.0, 2.0, 3.0]
    got = {r.i: r.m for r in T.rolling_weighted(df, ["k"], "b", [F.col("i")], "v", w, "m", min_periods=2).collect()}
    by_key = {}
    for k, i, v in rows:
        by_key.setdefault(k, []).append((i, v))
    for lst in by_key.values():
        for pos, (i, _) in enumerate(lst):
            frame = lst[max(0, pos - 2): pos + 1]
            ws = w[len(w) - len(frame):]
            pairs = [(wi, v) for wi, (_, v) in zip(ws, frame) if v is not None]
            want = sum(a * b for a, b in pairs) / sum(a for a, _ in pairs) if len(pairs) >= 2 else None
            assert got[i] == pytest.approx(want) if want is not None else got[i] is None


@pytest.mark.parametrize("alpha", [0.3, 0.9, 0.05])
def test_ewm_mean_matches_pandas(spark, alpha):
    _check_ewm(spark, alpha, lambda i, rnd: rnd.random() < 0.2)


@pytest.mark.parametrize("alpha", [0.5, 0.9, 1.0])
def test_ewm_mean_outlasts_long_null_runs(spark, alpha):
    _check_ewm(spark, alpha, lambda i, rnd: 12 < i < 1990, rows=2000)


def _check_ewm(spark, alpha, is_null, rows=300):
    import pandas as pd
    rnd = random.Random(int(alpha * 100))
    rows = [("hot" if i % 5 else "cold", i, None if is_null(i, rnd) else float(rnd.randint(-20, 20)))
            for i in range(rows)]
    df = spark.createDataFrame(rows, "k string, i long, v double").withColumn("b", F.floor(F.col("i") / 13).cast("long"))
    got = {r.i: r.e for r in T.ewm_mean(df, ["k"], "b", [F.col("i")], "v", alpha, "e").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "i", "v"])
    for _, g in pdf.groupby("k"):
        want = g["v"].astype(float).ewm(alpha=alpha, adjust=True, ignore_na=False).mean()
        for i, wv in zip(g["i"], want):
            if pd.isna(wv):
                assert got[i] is None
            else:
                assert got[i] == pytest.approx(wv, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("alpha", [0.02, 0.4])
def test_ewm_moments_match_pandas(spark, alpha):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"x": rng.normal(1e6, 3, 900), "y": rng.normal(0, 1, 900)})
    pdf.loc[:4, "x"] = 1e6 + 1
    pdf.loc[40:55, "y"] = np.nan
    rows = [("a", i, i // 100, r.x, None if np.isnan(r.y) else r.y) for i, r in enumerate(pdf.itertuples())]
    df = spark.createDataFrame(rows, "k string, i long, b long, x double, y double")
    got = T.ewm_moments(df, ["k"], "b", [F.col("i")], "x", "y", alpha).orderBy("i").toPandas()
    assert got["ewm_var_x"][1:5].tolist() == [0.0] * 4 and got["ewm_corr"][:5].isna().all()
    x, y = (c.where(pdf["y"].notna()).ewm(alpha=alpha) for c in (pdf["x"], pdf["y"]))
    want = {"mean_x": x.mean(), "var_y": y.var(), "var_x": x.var(), "cov": x.cov(pdf["y"]), "corr": x.corr(pdf["y"])}
    for name, values in want.items():
        np.testing.assert_allclose(got["ewm_" + name].astype(float)[6:], values[6:], rtol=1e-6, atol=1e-9, err_msg=name)


@pytest.mark.parametrize("closed", ["left", "right"])
@pytest.mark.parametrize("label", ["left", "right"])
def test_resample_every_follows_pandas(spark, closed, label):
    hours = {"a": [0, 5, 6, 7, 30, None], None: [-13, -1, 1], "b": [17]}
    df = spark.createDataFrame([(k, h) for k, v in hours.items() for h in v], "k string, h long")
    got = T.resample_every(df, F.col("h"), 6, {"n": F.count(F.lit(1))}, "edge", ["k"], origin=1, closed=closed, label=label)
    want = []
    for k, v in hours.items():
        at = pd.to_datetime(pd.Series([h for h in v if h is not None]), unit="h")
        counts = pd.Series(1, index=at).resample("6h", origin=pd.Timestamp(0) + pd.Timedelta("1h"), closed=closed, label=label).sum()
        want += [(k, t.value // 3_600_000_000_000, n) for t, n in counts.items()]
    assert sorted(((r.k, r.edge, r.n or 0) for r in got.collect()), key=repr) == sorted(want, key=repr)
