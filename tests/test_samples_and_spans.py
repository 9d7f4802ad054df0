"""Weighted samples, overlapping intervals and trailing counts on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from cargolens.operators import ordered as O
from cargolens.operators import tables as T


def test_chances_follow_the_weights(spark):
    df = spark.createDataFrame([(g, i, float(1 + i % 4)) for g in "ab" for i in range(50)], "g string, i long, w double")
    drawn = Counter()
    runs = df.crossJoin(spark.range(400).withColumnRenamed("id", "run"))
    for r in T.weighted_sample(runs, ["g", "run"], "w", 0.1, 3, ["g", "i", "run"]).collect():
        drawn[r.g, r.w] += 1
    assert sum(drawn.values()) == 2 * 400 * 5
    for g in "ab":
        rates = [drawn[g, w] / w for w in (1.0, 2.0, 3.0, 4.0)]
        assert max(rates) / min(rates) < 1.5


def test_overlaps_equal_all_pairs(spark):
    rnd, start = random.Random(3), dt.datetime(2026, 1, 1)

    def spans(n):
        out = []
        for i in range(n):
            a = start + dt.timedelta(hours=rnd.randint(0, 500))
            out.append((rnd.choice("xy"), i, rnd.choice([None, a, a, a]), rnd.choice([None, a + dt.timedelta(hours=rnd.randint(0, 200))])))
        return out

    left, right = spans(80), spans(90)
    got = O.overlap_join(spark.createDataFrame(left, "k string, i long, a timestamp, b timestamp"),
                         spark.createDataFrame(right, "k string, j long, c timestamp, d timestamp"), ["k"], ("a", "b"), ("c", "d"))
    end = dt.datetime.max
    want = sorted((i, j) for k, i, a, b in left for m, j, c, d in right
                  if k == m and a and c and a < (b or end) and c < (d or end) and max(a, c) < min(b or end, d or end))
    assert sorted((r.i, r.j) for r in got.collect()) == want and len(want) > 100


def test_trailing_counts_of_a_busy_key(spark):
    rnd = random.Random(6)
    rows = [("hot" if i % 9 else None, i, rnd.randint(0, 3000), rnd.choice(["a", "b", "c", None])) for i in range(1200)]
    df = spark.createDataFrame(rows, "k string, i long, t long, v string")
    got = {r.i: (r.n, r.d) for r in O.trailing_counts(df, ["k"], "t", 100, "v", "n", "d").collect()}
    for k, i, t, _ in rows:
        frame = [r for r in rows if r[0] == k and t - 100 < r[2] <= t]
        assert got[i] == (len(frame), len({r[3] for r in frame} - {None}))


def test_exact_copies_count_each(spark):
    df = spark.range(3).select(F.lit("k").alias("k"), F.lit(5).cast("long").alias("t"), F.lit("a").alias("v"))
    assert [tuple(r)[3:] for r in O.trailing_counts(df, ["k"], "t", 10, "v", "n", "d").collect()] == [(3, 1)] * 3
