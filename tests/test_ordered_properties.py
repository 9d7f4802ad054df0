"""Property test: bucketed scans equal whole-key windows for any bucket width and data."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cargolens.operators import ordered as O

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(1, 15))
def test_scan_keys_matches_windows(spark, rows, width):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t int, i int, v int").withColumn(
        "b", F.floor(F.col("t") / width).cast("long"))
    order = [F.col("t"), F.col("i")]
    got = O.scan_keys(df, ["k"], "b", order, position="p", last={"l": F.col("v")}, strict_last={"s": F.col("v")},
                      following={"f": F.col("v")}, running={"r": ("sum", F.col("v")), "m": ("max", F.col("v"))})
    got = {r.i: (r.p, r.l, r.s, r.f, r.r, r.m) for r in got.collect()}
    w = Window.partitionBy("k").orderBy("t", "i")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("i", (F.row_number().over(w) - 1).alias("p"),
                     F.last("v", True).over(upto).alias("l"),
                     F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("s"),
                     F.first("v", True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("f"),
                     F.sum("v").over(upto).alias("r"), F.max("v").over(upto).alias("m"))
    assert got == {r.i: (r.p, r.l, r.s, r.f, r.r, r.m) for r in want.collect()}
