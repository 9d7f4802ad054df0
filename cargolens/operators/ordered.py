"""Order-dependent operators that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a single hot key (a long-lived shipment, a busy customer)
becomes one huge sort. The operators here split each key's ordered rows into
*buckets* (a range of the ordering: a time span, or a block of positions).
Work inside a bucket is an ordinary window; what crosses a bucket boundary
is carried by a small per-bucket summary (one row per key and bucket),
windowed over buckets and joined back. The results are exact.

Conventions: ``by`` is a list of key column names (nulls form their own
group), ``order`` a list of non-null columns compared ascending, and
``bucket`` a non-null orderable column (a number, or a struct such as
(file, block)) that never decreases along ``order``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONG_MIN = -(2 ** 62)
DAY_SECONDS = 86_400


def time_key(ts: Column, nulls_first: bool = True) -> Column:
    """Microseconds since the epoch as a non-null sort key (nulls at an end)."""
    return F.coalesce(F.unix_micros(ts), F.lit(LONG_MIN if nulls_first else -LONG_MIN))


def time_bucket(ts: Column, width_seconds: int = DAY_SECONDS, nulls_first: bool = True) -> Column:
    """Bucket number of a timestamp; a null timestamp gets the first (or last) bucket."""
    b = F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("long")
    return F.coalesce(b, F.lit(LONG_MIN if nulls_first else -LONG_MIN))


def _on(by: list[str], this: str, other: str) -> Column:
    """Null-safe equality of the key columns of two aliased sides."""
    conds = [F.col(f"{this}.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in by]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def _join_summary(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a per-(key, bucket) summary back, null-safe on the keys."""
    s = summary.alias("_s")
    cond = _on(keys, "_d", "_s")
    out = df.alias("_d").join(s, cond, "left")
    extra = [c for c in summary.columns if c not in keys]
    return out.select(*[F.col(f"_d.{c}") for c in df.columns], *[F.col(f"_s.{c}") for c in extra])


def scan_keys(df: DataFrame, by: list[str], bucket: str, order: list[Column], position: str | None = None,
              last: dict[str, Column] | None = None, strict_last: dict[str, Column] | None = None,
              following: dict[str, Column] | None = None,
              running: dict[str, tuple[str, Column]] | None = None) -> DataFrame:
    """Several order-dependent results per key in one pass.

    * ``position``: name of a 0-based position column;
    * ``last``: for each name, the last non-null value at or before the row
      (``strict_last``: strictly before);
    * ``following``: the first non-null value at or after the row;
    * ``running``: running ``sum``, ``count``, ``min`` or ``max`` (inclusive).

    One window over ``(key, bucket)`` computes everything inside a bucket;
    one aggregate gives each bucket's summary, one window over the small
    summary table carries it across buckets, and one join brings it back.
    """
    last, strict_last, following, running = last or {}, strict_last or {}, following or {}, running or {}
    funcs = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
    merge = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
    tmp = df.withColumn("_ck", F.struct(*order))
    values = {}
    for group in (last, strict_last, following):
        for name, v in group.items():
            values[name] = v
    for name, (_, v) in running.items():
        values[name] = v
    tmp = tmp.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()])
    w = Window.partitionBy(*by, bucket).orderBy("_ck")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    inner = []
    if position:
        inner.append((F.row_number().over(w) - 1).alias("_w_pos"))
    inner += [F.last(f"_v_{n}", ignorenulls=True).over(upto).alias(f"_w_{n}") for n in last]
    inner += [F.last(f"_v_{n}", ignorenulls=True).over(before).alias(f"_w_{n}") for n in strict_last]
    inner += [F.first(f"_v_{n}", ignorenulls=True).over(after).alias(f"_w_{n}") for n in following]
    inner += [funcs[fn](f"_v_{n}").over(upto).alias(f"_w_{n}") for n, (fn, _) in running.items()]
    tmp = tmp.select("*", *inner)
    aggs = [F.count(F.lit(1)).alias("_s_count")]
    aggs += [F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col("_ck"))).alias(f"_s_{n}")
             for n in list(last) + list(strict_last)]
    aggs += [F.min_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col("_ck"))).alias(f"_s_{n}")
             for n in following]
    aggs += [funcs[fn](f"_v_{n}").alias(f"_s_{n}") for n, (fn, _) in running.items()]
    summary = tmp.groupBy(*by, bucket).agg(*aggs)
    kb = Window.partitionBy(*by).orderBy(bucket)
    prev_b = kb.rowsBetween(Window.unboundedPreceding, -1)
    next_b = kb.rowsBetween(1, Window.unboundedFollowing)
    carried = [F.coalesce(F.sum("_s_count").over(prev_b), F.lit(0)).alias("_c_pos")]
    carried += [F.last(f"_s_{n}", ignorenulls=True).over(prev_b).alias(f"_c_{n}") for n in list(last) + list(strict_last)]
    carried += [F.first(f"_s_{n}", ignorenulls=True).over(next_b).alias(f"_c_{n}") for n in following]
    carried += [merge[fn](f"_s_{n}").over(prev_b).alias(f"_c_{n}") for n, (fn, _) in running.items()]
    summary = summary.select(*by, bucket, *carried)
    j = _join_summary(tmp, summary, by + [bucket])
    outs = []
    if position:
        outs.append((F.col("_c_pos") + F.col("_w_pos")).cast("long").alias(position))
    outs += [F.coalesce(f"_w_{n}", f"_c_{n}").alias(n) for n in list(last) + list(strict_last) + list(following)]
    for n, (fn, _) in running.items():
        w_, c_ = F.col(f"_w_{n}"), F.col(f"_c_{n}")
        if fn in ("sum", "count"):
            r = F.coalesce(w_, F.lit(0)) + F.coalesce(c_, F.lit(0))
            if fn == "sum":
                r = F.when(w_.isNull() & c_.isNull(), F.lit(None)).otherwise(r)
        else:
            r = (F.least if fn == "min" else F.greatest)(w_, c_)
        outs.append(r.alias(n))
    keep = [c for c in df.columns if c not in {position, *values}]
    return j.select(*keep, *outs)


def carry_last(df: DataFrame, by: list[str], bucket: str, order: list[Column], value: Column, out: str,
               include_current: bool = True) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row (within ``by``).

    With ``include_current=False`` only strictly earlier rows count.
    """
    if include_current:
        return scan_keys(df, by, bucket, order, last={out: value})
    return scan_keys(df, by, bucket, order, strict_last={out: value})


def carry_next(df: DataFrame, by: list[str], bucket: str, order: list[Column], value: Column, out: str) -> DataFrame:
    """Add ``out``: the first non-null ``value`` at or after each row (within ``by``)."""
    return scan_keys(df, by, bucket, order, following={out: value})


def row_positions(df: DataFrame, by: list[str], bucket: str, order: list[Column], out: str = "_pos0") -> DataFrame:
    """Add ``out``: the 0-based position of each row in its key's order.

    Position = rows of earlier buckets (a running sum over the small
    per-bucket count table) + the row number inside its bucket.
    """
    return scan_keys(df, by, bucket, order, position=out)


def rolling_rows(df: DataFrame, by: list[str], bucket: str, order: list[Column], n: int,
                 aggs: dict[str, Column], chunk: int = 100_000, after: int = 0) -> DataFrame:
    """Aggregates over each row, up to ``n - 1`` preceding and up to ``after`` following rows of its key.

    ``aggs`` maps output names to aggregate expressions (``F.avg("x")``).
    Rows are numbered, cut into chunks of ``chunk`` positions, and the last
    ``n - 1`` rows of every chunk are copied into the next one, the first
    ``after`` into the one before, so each frame lies entirely inside one chunk.
    """
    size = max(chunk, n, after)
    pos = row_positions(df, by, bucket, order, "_p")
    pos = pos.withColumn("_chunk", F.floor(F.col("_p") / size).cast("long"))
    halo = (pos.where((F.col("_p") % size) >= size - (n - 1))
            .withColumn("_chunk", F.col("_chunk") + 1).withColumn("_halo", F.lit(True)))
    both = pos.withColumn("_halo", F.lit(False)).unionByName(halo)
    if after:
        both = both.unionByName(pos.where((F.col("_p") % size < after) & (F.col("_chunk") > 0))
                                .withColumn("_chunk", F.col("_chunk") - 1).withColumn("_halo", F.lit(True)))
    w = Window.partitionBy(*by, "_chunk").orderBy("_p").rowsBetween(-(n - 1), after)
    for name, agg in aggs.items():
        both = both.withColumn(name, agg.over(w))
    return both.where(~F.col("_halo")).drop("_chunk", "_halo")


def running(df: DataFrame, by: list[str], bucket: str, order: list[Column], value: Column, fn: str,
            out: str) -> DataFrame:
    """Running ``sum``, ``count``, ``min`` or ``max`` of ``value`` in key order (inclusive); null where ``value`` is."""
    scanned = scan_keys(df.withColumn("_given", value.isNotNull()), by, bucket, order, running={out: (fn, value)})
    return scanned.withColumn(out, F.when(F.col("_given"), F.col(out))).drop("_given")


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_time: str, right_time: str,
              right_cols: list[str], direction: str = "backward", allow_exact: bool = True,
              right_tiebreak: list[str] | None = None, tolerance_seconds: float | None = None,
              bucket_seconds: int = DAY_SECONDS, prefix: str = "right_") -> DataFrame:
    """As-of join: each left row gets the nearest right row of the same key in time.

    ``backward`` takes the latest right row not after the left time,
    ``forward`` the earliest not before, ``nearest`` the closer of the two
    (backward on ties). Among right rows at the same time the one with the
    highest ``right_tiebreak`` wins. Rows with a null time are rejected on
    both sides. Right columns come back prefixed with ``prefix``.
    """
    if direction == "nearest":
        b = asof_join(left, right, by, left_time, right_time, right_cols, "backward", allow_exact,
                      right_tiebreak, tolerance_seconds, bucket_seconds, "_b_")
        f = asof_join(b, right, by, left_time, right_time, right_cols, "forward", allow_exact,
                      right_tiebreak, tolerance_seconds, bucket_seconds, "_f_")
        lt = F.unix_micros(F.col(left_time))
        db = lt - F.unix_micros(F.col(f"_b_{right_time}"))
        dfw = F.unix_micros(F.col(f"_f_{right_time}")) - lt
        use_f = F.col(f"_b_{right_time}").isNull() | (dfw < db)
        sel = [c for c in left.columns] + [
            F.when(use_f, F.col(f"_f_{c}")).otherwise(F.col(f"_b_{c}")).alias(prefix + c) for c in right_cols]
        return f.select(*sel)
    tb = right_tiebreak or []
    lcols = left.columns
    sign = 1 if direction == "backward" else -1
    l_side, r_side = (1, 0) if allow_exact else (0, 1)
    l_type = left.select(F.struct(*lcols).alias("v")).schema["v"].dataType
    r_type = right.select(F.struct(*right_cols).alias("v")).schema["v"].dataType
    tb_type = right.select(F.struct(*tb).alias("v")).schema["v"].dataType
    lt = left.where(F.col(left_time).isNotNull()).select(
        *[F.col(c) for c in by], (F.unix_micros(F.col(left_time)) * sign).alias("_t"),
        F.lit(l_side).alias("_side"), F.lit(None).cast(tb_type).alias("_tb"),
        F.struct(*[F.col(c) for c in lcols]).alias("_l"), F.lit(None).cast(r_type).alias("_r"))
    rt = right.where(F.col(right_time).isNotNull()).select(
        *[F.col(c) for c in by], (F.unix_micros(F.col(right_time)) * sign).alias("_t"),
        F.lit(r_side).alias("_side"), F.struct(*[F.col(c) for c in tb]).alias("_tb"),
        F.lit(None).cast(l_type).alias("_l"), F.struct(*[F.col(c) for c in right_cols]).alias("_r"))
    u = lt.unionByName(rt)
    width = bucket_seconds * 1_000_000
    u = u.withColumn("_bucket", F.floor(F.col("_t") / F.lit(width)).cast("long"))
    carried = carry_last(u, by, "_bucket", [F.col("_t"), F.col("_side"), F.col("_tb")], F.col("_r"), "_m")
    res = carried.where(F.col("_side") == l_side)
    res = res.select(*[F.col(f"_l.{c}").alias(c) for c in lcols],
                     *[F.col(f"_m.{c}").alias(prefix + c) for c in right_cols])
    if tolerance_seconds is not None:
        d = F.abs(F.unix_micros(F.col(left_time)) - F.unix_micros(F.col(prefix + right_time)))
        keep = d <= F.lit(int(tolerance_seconds * 1_000_000))
        res = res.select(*[F.col(c) for c in lcols],
                         *[F.when(keep, F.col(prefix + c)).alias(prefix + c) for c in right_cols])
    return res


def global_positions(df: DataFrame, order: list[Column], out: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of every row in one total order.

    The rows are range-partitioned on the order and sorted within each
    partition; a row's position is the number of rows in earlier partitions
    (from a table with one row per partition) plus its index in its own.
    No step ever holds more than one partition's rows. ``order`` must be a
    total order (unique keys), so a partition recomputed after an executor
    loss numbers its rows exactly as before.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ids = (ranged.withColumn("_mid", F.monotonically_increasing_id())
           .withColumn("_part", F.shiftright(F.col("_mid"), 33))
           .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off"))
    joined = ids.join(F.broadcast(offsets), "_part")
    return joined.withColumn(out, (F.col("_off") + F.col("_local") + 1).cast("long")).drop(
        "_mid", "_part", "_local", "_off")


def rolling_time(df: DataFrame, by: list[str], time_us: str, width_us: int, aggs: dict[str, Column],
                 bucket_width: int | None = None) -> DataFrame:
    """Aggregates over the frame ``(t - width, t]`` of each row's key (rows at ``t`` included).

    Rows are cut into time buckets at least ``width`` wide; every row is
    also copied, as a halo, into the following bucket, so each frame lies
    inside its own bucket plus the halo.
    """
    bw = max(bucket_width or width_us, width_us)
    tmp = df.withColumn("_tb", F.floor(F.col(time_us) / F.lit(bw)).cast("long"))
    halo = tmp.withColumn("_tb", F.col("_tb") + 1).withColumn("_halo", F.lit(True))
    both = tmp.withColumn("_halo", F.lit(False)).unionByName(halo)
    w = Window.partitionBy(*by, "_tb").orderBy(F.col(time_us)).rangeBetween(-(width_us - 1), 0)
    for name, agg in aggs.items():
        both = both.withColumn(name, agg.over(w))
    return both.where(~F.col("_halo")).drop("_tb", "_halo")


def interval_join(points: DataFrame, intervals: DataFrame, by: list[str], point: str, start: str, end: str,
                  closed: str = "right", bucket_seconds: int = DAY_SECONDS, how: str = "inner") -> DataFrame:
    """Join each point (a timestamp) to the intervals of the same key that contain it.

    ``closed`` is ``right`` for ``(start, end]``, ``left`` for ``[start, end)``,
    ``both`` or ``neither``. Each interval is listed once per time bucket it
    touches, so the join is an equi-join on ``(key, bucket)`` followed by the
    exact range test; no pairs outside a shared bucket are ever formed.
    """
    width = bucket_seconds * 1_000_000
    p = points.withColumn("_pb", F.floor(F.unix_micros(F.col(point)) / F.lit(width)).cast("long"))
    i = intervals.withColumn("_ib", F.explode(F.sequence(
        F.floor(F.unix_micros(F.col(start)) / F.lit(width)).cast("long"),
        F.floor(F.unix_micros(F.col(end)) / F.lit(width)).cast("long"))))
    i = i.where(F.col(start) <= F.col(end))
    lo = (F.col(point) > F.col(start)) if closed in ("right", "neither") else (F.col(point) >= F.col(start))
    hi = (F.col(point) < F.col(end)) if closed in ("left", "neither") else (F.col(point) <= F.col(end))
    cond = reduce(lambda a, b: a & b, [p[c] == i[c] for c in by] + [p["_pb"] == i["_ib"]]) & lo & hi
    out = p.join(i, cond, how)
    keep = [p[c] for c in p.columns if c != "_pb"] + [i[c] for c in intervals.columns if c not in by]
    return out.select(*keep)


def overlap_join(left: DataFrame, right: DataFrame, by: list[str], left_span: tuple[str, str], right_span: tuple[str, str],
                 bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Join intervals ``[start, end)`` of the same key that are in force together at some time.

    A null end stays open; rows with a null start or an end not after it match nothing. Each interval is
    listed once per time bucket it touches, and a pair is formed only in the first bucket that it shares. Column names
    other than ``by`` must differ between the two sides.
    """
    width = bucket_seconds * 1_000_000

    def number(at: Column) -> Column:
        return F.floor(at / F.lit(width)).cast("long")

    starts = left.select(F.unix_micros(left_span[0]).alias("at")).unionAll(right.select(F.unix_micros(right_span[0])))
    latest = starts.agg(F.max("at")).scalar()

    def listed(df: DataFrame, span: tuple[str, str], mark: str) -> DataFrame:
        start, end = (F.unix_micros(c) for c in span)
        df = df.where(start.isNotNull() & (end.isNull() | (end > start)))
        last = F.greatest(start, F.least(F.coalesce(end - 1, latest), latest))
        return df.withColumn(f"_{mark}first", number(start)).withColumn(f"_{mark}", F.explode(F.sequence(number(start), number(last))))

    keys = {c: f"_by_{c}" for c in by}
    le, r = listed(left, left_span, "l"), listed(right, right_span, "r").withColumnsRenamed(keys)
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(k) for c, k in keys.items()], F.col("_l") == F.col("_r"))
    both = (F.col(left_span[0]) < F.coalesce(right_span[1], F.lit("9999-12-31").cast("timestamp"))) & (
        F.col(right_span[0]) < F.coalesce(left_span[1], F.lit("9999-12-31").cast("timestamp")))
    out = le.join(r, same & both & (F.col("_l") == F.greatest("_lfirst", "_rfirst")))
    return out.select(*left.columns, *[c for c in right.columns if c not in by])


def trailing_counts(df: DataFrame, by: list[str], time_us: str, width_us: int, value: str, rows: str, distinct: str) -> DataFrame:
    """Add the number of rows, and of distinct non-null values, in the frame ``(t - width, t]`` of each row's key.

    Each row counts from its time on until ``width`` later, its value only until it occurs again. So both numbers are
    running sums of steps up and down, and take the same work however many rows a frame holds.
    """
    def step(at: Column, n: Column, d: Column, row: Column) -> Column:
        return F.struct(at.alias("at"), n.cast("int").alias("n"), d.cast("int").alias("d"), row.alias("row"))

    tmp = df.withColumn("_id", F.struct(*df.columns)).select(*by, F.col(value).alias("_v"), F.col(time_us).alias("_t"), "_id")
    tmp = tmp.withColumn("_b", -F.floor(F.col("_t") / F.lit(width_us)).cast("long"))
    tmp = scan_keys(tmp, [*by, "_v"], "_b", [-F.col("_t"), F.xxhash64("_id")], strict_last={"_next": F.col("_t")})
    ends, known, zero = F.col("_t") + width_us, F.col("_v").isNotNull().cast("int"), F.lit(0)
    none = F.lit(None).cast(tmp.schema["_id"].dataType)
    steps = F.array(step(F.col("_t"), F.lit(1), known, none), step(ends, F.lit(-1), zero, none),
                    step(F.least(ends, "_next"), zero, -known, none), step(F.col("_t"), zero, zero, F.col("_id")))
    log = tmp.select(*by, F.explode(steps).alias("s")).select(*by, "s.*")
    log = log.withColumn("_b", F.floor(F.col("at") / F.lit(width_us)).cast("long"))
    log = scan_keys(log, by, "_b", [F.col("at"), F.col("row").isNotNull(), F.xxhash64("row")],
                    running={rows: ("sum", F.col("n")), distinct: ("sum", F.col("d"))})
    return log.where("row is not null").select("row.*", F.col(rows).cast("long").alias(rows), F.col(distinct).cast("long").alias(distinct))
