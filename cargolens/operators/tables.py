"""General table operations on DataFrames: joins, grouping, reshaping, ordering and sets.

These are plain functions over DataFrames for the table work a data team
does around the feeds. Index labels of single-machine tables become
ordinary key columns here, and every order-dependent operation takes an
explicit ordering. Per-key ordered work goes through the bucketed
operators of :mod:`cargolens.operators.ordered`, so a hot key is split.
"""

from __future__ import annotations

from functools import reduce

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.operators import ordered as O


def _and(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


# --------------------------------------------------------------------------- joins

def equi_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner",
              suffixes: tuple[str, str] = ("_x", "_y"), nulls_equal: bool = True) -> DataFrame:
    """Join on equal keys; null keys match each other unless ``nulls_equal`` is false.

    Key columns are coalesced into one; other clashing names get ``suffixes``.
    """
    lo = left.select(*[F.col(c).alias(c + suffixes[0] if c in right.columns and c not in on else c)
                       for c in left.columns]).alias("_l")
    ro = right.select(*[F.col(c).alias(c + suffixes[1] if c in left.columns and c not in on else c)
                        for c in right.columns]).alias("_r")
    eq = (lambda a, b: a.eqNullSafe(b)) if nulls_equal else (lambda a, b: a == b)
    j = lo.join(ro, _and([eq(F.col(f"_l.{k}"), F.col(f"_r.{k}")) for k in on]), how)
    keys = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) if how in ("right", "full", "outer")
            else F.col(f"_l.{k}").alias(k) for k in on]
    rest_l = [F.col(f"_l.{c}") for c in lo.columns if c not in on]
    rest_r = [F.col(f"_r.{c}") for c in ro.columns if c not in on]
    return j.select(*keys, *rest_l, *rest_r)


def audited_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "full",
                 validate: str | None = None) -> DataFrame:
    """Join with a ``_merge`` marker (``both``, ``left_only``, ``right_only``).

    ``validate`` ('1:1', '1:m', 'm:1') checks key uniqueness on the sides it
    names and raises when it fails; the check is one aggregate per side.
    """
    if validate:
        sides = {"1:1": (left, right), "1:m": (left,), "m:1": (right,)}[validate]
        for side in sides:
            dup = side.groupBy(*on).count().where(F.col("count") > 1).limit(1).count()
            if dup:
                raise ValueError(f"join keys are not unique for validate={validate}")
    lm = left.withColumn("_in_l", F.lit(True))
    rm = right.withColumn("_in_r", F.lit(True))
    j = equi_join(lm, rm, on, how)
    marker = (F.when(F.col("_in_l") & F.col("_in_r"), "both").when(F.col("_in_l"), "left_only")
              .otherwise("right_only"))
    return j.withColumn("_merge", marker).drop("_in_l", "_in_r")


def semi_anti_join(left: DataFrame, right: DataFrame, on: list[str], negate: bool = False) -> DataFrame:
    """Rows of ``left`` whose keys appear (or, with ``negate``, do not appear) in ``right``."""
    return left.join(right.select(*on).distinct(), on, "left_anti" if negate else "left_semi")


def patch_table(target: DataFrame, source: DataFrame, keys: list[str], mode: str = "fill") -> DataFrame:
    """Fill the target's nulls from ``source`` (``fill``) or overwrite with its non-null values (``overwrite``)."""
    cols = [c for c in target.columns if c not in keys and c in source.columns]
    s = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in cols])
    j = target.join(s, keys, "left")
    if mode == "fill":
        out = [F.coalesce(F.col(c), F.col(f"_src_{c}")).alias(c) if c in cols else F.col(c) for c in target.columns]
    else:
        out = [F.coalesce(F.col(f"_src_{c}"), F.col(c)).alias(c) if c in cols else F.col(c) for c in target.columns]
    return j.select(*out)


def compare_tables(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Differing cells of rows present in both tables: key, column, self and other value."""
    cols = [c for c in left.columns if c not in keys and c in right.columns]
    ls = left.select(*keys, F.struct(*[F.col(c).cast("string").alias(c) for c in cols]).alias("_a"))
    rs = right.select(*keys, F.struct(*[F.col(c).cast("string").alias(c) for c in cols]).alias("_b"))
    j = ls.join(rs, keys)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_a.{c}").alias("self"),
                               F.col(f"_b.{c}").alias("other")) for c in cols])
    diff = F.filter(cells, lambda e: ~e["self"].eqNullSafe(e["other"]))
    return j.select(*keys, F.explode(diff).alias("d")).select(*keys, "d.*")


def ordered_merge(left: DataFrame, right: DataFrame, on: str, by: list[str], fill: bool = True,
                  bucket_seconds: int = O.DAY_SECONDS) -> DataFrame:
    """Outer merge on a time column within keys; with ``fill`` each side's last row is carried forward."""
    lcols = [c for c in left.columns if c not in by + [on]]
    rcols = [c for c in right.columns if c not in by + [on]]
    lt = left.select(*by, on, F.struct(*lcols).alias("_ls"))
    rt = right.select(*by, on, F.struct(*rcols).alias("_rs"))
    lg = lt.groupBy(*by, on).agg(F.last("_ls").alias("_ls"))
    rg = rt.groupBy(*by, on).agg(F.last("_rs").alias("_rs"))
    j = lg.join(rg, by + [on], "full")
    if fill:
        j = j.withColumn("_b", O.time_bucket(F.col(on), bucket_seconds))
        j = O.carry_last(j, by, "_b", [F.unix_micros(on)], F.col("_ls"), "_ls")
        j = O.carry_last(j, by, "_b", [F.unix_micros(on)], F.col("_rs"), "_rs").drop("_b")
    return j.select(*by, on, *[F.col(f"_ls.{c}").alias(c) for c in lcols], *[F.col(f"_rs.{c}").alias(c) for c in rcols])


# --------------------------------------------------------------------------- grouping

def group_aggregate(df: DataFrame, by: list[str], named: dict[str, tuple[str, str]],
                    dropna: bool = True) -> DataFrame:
    """Named aggregates per group: count, size, sum, prod, min, max, mean, any, all.

    Null keys form no group unless ``dropna`` is false; the sum of an
    all-null group is 0. Partial aggregation happens before the shuffle.
    """
    fns = {
        "count": lambda c: F.count(c), "size": lambda c: F.count(F.lit(1)),
        "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)), "prod": lambda c: F.coalesce(F.product(c), F.lit(1.0)),
        "min": F.min, "max": F.max, "mean": F.avg,
        "any": lambda c: F.coalesce(F.bool_or(c.cast("boolean")), F.lit(False)),
        "all": lambda c: F.coalesce(F.bool_and(c.cast("boolean")), F.lit(True)),
    }
    src = df.where(_and([F.col(b).isNotNull() for b in by])) if dropna else df
    return src.groupBy(*by).agg(*[fns[fn](F.col(col)).alias(name) for name, (fn, col) in named.items()])


def count_distinct(df: DataFrame, by: list[str], col: str, dropna: bool = True) -> DataFrame:
    """Distinct values per group; with ``dropna=False`` a null counts as one more value."""
    agg = F.count_distinct(col)
    if not dropna:
        agg = agg + F.max(F.col(col).isNull().cast("int"))
    return df.groupBy(*by).agg(agg.alias(f"{col}_distinct"))


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` where null equals null, keeping the left side's keys."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = _and([F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])


def frequencies(df: DataFrame, col: str, by: list[str] | None = None, normalize: bool = False) -> DataFrame:
    """Value counts per group with their share and every tied mode flagged (nulls never modes)."""
    by = by or []
    g = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    tot = g.groupBy(*by).agg(F.sum("n").alias("_tot"), F.max(F.when(F.col(col).isNotNull(), F.col("n"))).alias("_top"))
    if by:
        out = _null_safe(g, tot, by, "left")
    else:
        whole = tot.select(F.struct("_tot", "_top").alias("t")).scalar()
        out = g.withColumn("_tot", whole["_tot"]).withColumn("_top", whole["_top"])
    out = out.withColumn("is_mode", F.col(col).isNotNull() & (F.col("n") == F.col("_top")))
    if normalize:
        out = out.withColumn("share", F.col("n") / F.col("_tot"))
    return out.drop("_tot", "_top")


def group_transform(df: DataFrame, by: list[str], value: str, fn: str = "mean",
                    keep: Column | None = None, out: str | None = None) -> DataFrame:
    """Repeat a group aggregate on every row; with ``keep`` (over ``out``) keep only whole passing groups.

    The aggregate is a grouped aggregate joined back, not a window over the
    whole group, so a large group is combined map-side.
    """
    fns = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "count": F.count}
    name = out or f"{value}_{fn}"
    g = df.groupBy(*by).agg(fns[fn](value).alias(name))
    res = df.join(g, by, "left")
    return res.where(keep) if keep is not None else res


def resample(df: DataFrame, ts: str, unit: str, aggs: dict[str, Column], by: list[str] | None = None) -> DataFrame:
    """Aggregate rows into calendar buckets (``hour``, ``day``, ``week``, ``month``...), empty buckets included."""
    by = by or []
    b = df.withColumn("_bucket", F.date_trunc(unit, ts))
    g = b.groupBy(*by, "_bucket").agg(*[v.alias(k) for k, v in aggs.items()])
    span = g.groupBy(*by).agg(F.min("_bucket").alias("_a"), F.max("_bucket").alias("_z"))
    grid = span.select(*by, F.explode(F.sequence("_a", "_z", F.expr(f"interval 1 {unit}"))).alias("_bucket"))
    return grid.join(g, by + ["_bucket"], "left").withColumnRenamed("_bucket", f"{ts}_{unit}")


def resample_every(df: DataFrame, at: Column, width: int, aggs: dict[str, Column], out: str, by: list[str] | None = None,
                   origin: int = 0, closed: str = "left", label: str = "left") -> DataFrame:
    """Aggregate rows into buckets of equal ``width``, empty ones between a key's first and last included.

    ``at`` is a whole number, such as microseconds or days. Edges lie at ``origin`` and every ``width`` from there. A
    row on an edge belongs to the bucket that is ``closed`` there: the one that it begins (``left``) or ends (``right``).
    Column ``out`` is the bucket's ``label`` edge. Rows without a number are left out; aggregates of empty buckets are null.
    """
    if {closed, label} - {"left", "right"}:
        raise ValueError(f"closed and label are 'left' or 'right', not {closed!r} and {label!r}")
    by = by or []
    first = at - F.pmod(at - origin, F.lit(width)) if closed == "left" else at + F.pmod(origin - at, F.lit(width)) - width
    edge = first if label == "left" else first + width
    found = df.withColumn(out, edge.cast("long")).where(F.col(out).isNotNull()).groupBy(*by, out).agg(*[v.alias(k) for k, v in aggs.items()])
    span = found.groupBy(*by).agg(F.min(out).alias("_a"), F.max(out).alias("_z")).where("_a is not null")
    grid = span.select(*by, F.explode(F.sequence("_a", "_z", F.lit(width).cast("long"))).alias(out))
    return _null_safe(grid, found, [*by, out], "left")


# --------------------------------------------------------------------------- order

def sort_rows(df: DataFrame, keys: list[str], ascending: list[bool] | None = None,
              nulls_last: bool = True) -> DataFrame:
    """Total order over the keys (range-partitioned sort; nulls last by default)."""
    asc = ascending or [True] * len(keys)
    cols = []
    for k, a in zip(keys, asc):
        c = F.col(k)
        cols.append((c.asc_nulls_last() if nulls_last else c.asc_nulls_first()) if a
                    else (c.desc_nulls_last() if nulls_last else c.desc_nulls_first()))
    return df.orderBy(*cols)


def top_k(df: DataFrame, n: int, column: str, largest: bool = True, keep: str = "first",
          tiebreak: list[str] | None = None) -> DataFrame:
    """The ``n`` largest (or smallest) rows; ``keep='all'`` keeps every row tied at the cut.

    The rank filter is applied per partition before the final ordering.
    """
    order = F.col(column).desc_nulls_last() if largest else F.col(column).asc_nulls_last()
    extra = [F.col(c).desc() if keep == "last" else F.col(c).asc() for c in (tiebreak or [])]
    w = Window.orderBy(order, *extra)
    rk = F.rank().over(Window.orderBy(order)) if keep == "all" else F.row_number().over(w)
    return df.where(F.col(column).isNotNull()).withColumn("_rk", rk).where(F.col("_rk") <= n).drop("_rk")


def group_slice(df: DataFrame, by: list[str], order: list[Column], head: int | None = None,
                tail: int | None = None) -> DataFrame:
    """The first ``head`` and/or last ``tail`` rows of every group (a per-group top-k filter)."""
    parts = []
    if head:
        parts.append(df.withColumn("_rk", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
                     .where(F.col("_rk") <= head).drop("_rk"))
    if tail:
        rev = [o.desc() for o in order]
        parts.append(df.withColumn("_rk", F.row_number().over(Window.partitionBy(*by).orderBy(*rev)))
                     .where(F.col("_rk") <= tail).drop("_rk"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct() if len(parts) > 1 else out


def shift_diff(df: DataFrame, by: list[str], bucket: str, order: list[Column], value: str,
               periods: int = 1) -> DataFrame:
    """``value`` of the row ``periods`` positions earlier, the difference and the percent change.

    Positions are numbered per key with bucketed windows; the earlier row is
    found by an equi-join on ``(key, position - periods)``, so any distance
    costs one join and no key is sorted in one task.
    """
    p = O.row_positions(df, by, bucket, order, "_p")
    prev = p.select(*[F.col(c).alias(f"_k_{c}") for c in by], (F.col("_p") + periods).alias("_pp"),
                    F.col(value).alias("_shifted"))
    cond = _and([F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in by] + [F.col("_p") == F.col("_pp")])
    j = p.join(prev, cond, "left")
    return (j.drop(*[f"_k_{c}" for c in by], "_pp")
            .withColumn(f"{value}_shift", F.col("_shifted"))
            .withColumn(f"{value}_diff", F.col(value) - F.col("_shifted"))
            .withColumn(f"{value}_pct_change", F.try_divide(F.col(value) - F.col("_shifted"), F.col("_shifted")))
            .drop("_shifted", "_p"))


def fill_gaps(df: DataFrame, by: list[str], bucket: str, order: list[Column], value: str,
              method: str = "ffill", limit: int | None = None) -> DataFrame:
    """Forward (``ffill``) or backward (``bfill``) fill of nulls, optionally at most ``limit`` rows far."""
    p = O.row_positions(df, by, bucket, order, "_p")
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_p").alias("p"), F.col(value).alias("v")))
    fn = O.carry_last if method == "ffill" else O.carry_next
    p = fn(p, by, bucket, order, known, "_k")
    ok = F.lit(True) if limit is None else (F.abs(F.col("_p") - F.col("_k.p")) <= limit)
    return p.withColumn(value, F.when(F.col(value).isNotNull(), F.col(value)).when(ok, F.col("_k.v"))).drop("_k", "_p")


def sequence_checks(df: DataFrame, by: list[str], bucket: str, order: list[Column], value: str) -> DataFrame:
    """Per group: whether ``value`` is unique and whether it never decreases along the order."""
    p = O.carry_last(df, by, bucket, order, F.col(value), "_prev", include_current=False)
    return p.groupBy(*by).agg(
        (F.count(value) == F.count_distinct(value)).alias("unique"),
        F.coalesce(F.bool_and(F.col("_prev").isNull() | (F.col("_prev") <= F.col(value))), F.lit(True))
        .alias("monotonic"))


def deduplicate(df: DataFrame, subset: list[str], order: list[Column], keep: str = "first") -> DataFrame:
    """Drop repeated keys, keeping the ``first`` or ``last`` row in ``order``, or ``none`` of them.

    ``first``/``last`` are per-key top-1 filters (limited per partition first);
    ``none`` counts keys with an aggregate and anti-joins the repeated ones.
    """
    if keep == "none":
        rep = df.groupBy(*subset).count().where(F.col("count") > 1).drop("count")
        return _null_safe(df, rep, subset, "left_anti")
    o = order if keep == "first" else [c.desc() for c in order]
    return (df.withColumn("_rk", F.row_number().over(Window.partitionBy(*subset).orderBy(*o)))
            .where(F.col("_rk") == 1).drop("_rk"))


# --------------------------------------------------------------------------- sets

def concat_tables(dfs: list[DataFrame], join: str = "outer", labels: list[str] | None = None,
                  label_col: str = "source") -> DataFrame:
    """Stack tables by column name (all columns, or only shared ones with ``inner``), with a source label."""
    cols = reduce(lambda a, b: [c for c in a if c in b], [d.columns for d in dfs]) if join == "inner" else None
    parts = []
    for i, d in enumerate(dfs):
        d = d.select(*cols) if cols is not None else d
        if labels:
            d = d.withColumn(label_col, F.lit(labels[i]))
        parts.append(d)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def set_ops(left: DataFrame, right: DataFrame, op: str) -> DataFrame:
    """``union``, ``intersection``, ``difference`` or ``symmetric_difference`` of distinct rows."""
    if op == "union":
        return left.union(right).distinct()
    if op == "intersection":
        return left.intersect(right)
    if op == "difference":
        return left.subtract(right)
    return left.subtract(right).union(right.subtract(left))


# --------------------------------------------------------------------------- reshaping

def pivot_table(df: DataFrame, index: list[str], columns: str, values: str, agg: str = "sum",
                categories: list | None = None, margins: bool = False, margin_label: str = "All") -> DataFrame:
    """Aggregate ``values`` by ``index`` rows and ``columns`` categories; with ``margins`` add totals.

    Give ``categories`` to avoid a pass that discovers them. Margins are
    one extra aggregate per side (row totals, and the total row).
    """
    fns = {"sum": F.sum, "count": F.count, "mean": F.avg, "min": F.min, "max": F.max}
    fn = fns[agg]
    wide = df.groupBy(*index).pivot(columns, categories).agg(fn(values))
    if not margins:
        return wide
    row_tot = df.groupBy(*index).agg(fn(values).alias(margin_label))
    out = wide.join(row_tot, index, "left")
    col_tot = df.groupBy().pivot(columns, categories).agg(fn(values))
    bottom = col_tot.withColumn(margin_label, df.agg(fn(values)).scalar())
    bottom = bottom.select(*[F.lit(margin_label).alias(i) for i in index], *bottom.columns)
    return out.unionByName(bottom, allowMissingColumns=True)


def crosstab(df: DataFrame, rows: str, cols: str, normalize: str | None = None) -> DataFrame:
    """Counts of ``rows`` by ``cols`` (long form), optionally as shares of ``all``, ``index`` or ``columns``."""
    g = df.groupBy(rows, cols).agg(F.count(F.lit(1)).alias("n"))
    if normalize == "all":
        return g.withColumn("share", F.col("n") / df.agg(F.count(F.lit(1))).scalar())
    if normalize in ("index", "columns"):
        k = rows if normalize == "index" else cols
        tot = g.groupBy(k).agg(F.sum("n").alias("_t"))
        return g.join(tot, k).withColumn("share", F.col("n") / F.col("_t")).drop("_t")
    return g


def unpivot(df: DataFrame, ids: list[str], values: list[str], name: str = "variable",
            value: str = "value") -> DataFrame:
    """Wide to long: one row per id and value column."""
    return df.unpivot(ids, values, name, value)


def explode_rows(df: DataFrame, col: str) -> DataFrame:
    """One row per list element; an empty or null list gives one row with null."""
    return df.withColumn(col, F.explode_outer(col))


def one_hot(df: DataFrame, col: str, categories: list[str], prefix: str | None = None,
            drop_first: bool = False) -> DataFrame:
    """An indicator column per category (exact match), all zeros for others and null."""
    cats = categories[1:] if drop_first else categories
    pre = prefix or col
    return df.select("*", *[F.coalesce((F.col(col) == c).cast("int"), F.lit(0)).alias(f"{pre}_{c}") for c in cats])


def bin_values(df: DataFrame, col: str, edges: list[float] | None = None, q: int | None = None,
               out: str | None = None) -> DataFrame:
    """Right-closed bins by ``edges`` (1-based; 0 below the first edge) or by ``q`` quantile bins."""
    name = out or f"{col}_bin"
    x = F.col(col)
    if q is not None:
        qs = df.agg(F.percentile(col, [i / q for i in range(1, q)]).alias("e")).scalar()
        expr = F.lit(q)
        for i in range(q - 2, -1, -1):
            expr = F.when(x <= qs[i], F.lit(i + 1)).otherwise(expr)
        return df.withColumn(name, F.when(x.isNotNull(), expr))
    expr = F.lit(len(edges) - 1)
    for i in range(len(edges) - 2, -1, -1):
        expr = F.when(x <= edges[i + 1], F.lit(i + 1)).otherwise(expr)
    return df.withColumn(name, F.when(x.isNull(), None).when(x <= edges[0], F.lit(0)).when(x > edges[-1], None)
                         .otherwise(expr))


def encode_categories(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """0-based integer codes for the distinct values of ``col`` in sorted order (null stays null).

    The code table holds one row per distinct value, numbered with range
    partitioning (no single-task sort), and is joined back.
    """
    name = out or f"{col}_code"
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    codes = O.global_positions(values, [F.col(col)], "_code").select(col, (F.col("_code") - 1).cast("int").alias(name))
    return df.join(codes, col, "left")


def flatten_json(df: DataFrame, col: str, schema: str, record_path: str | None = None, sep: str = "_") -> DataFrame:
    """Parse a JSON column, optionally explode a list of records, and flatten nested fields into columns."""
    parsed = df.withColumn("_j", F.from_json(col, schema))
    if record_path:
        parsed = parsed.withColumn("_rec", F.explode_outer(F.col(f"_j.{record_path}")))
    root = "_rec" if record_path else "_j"

    def leaves(dtype, prefix):
        from pyspark.sql.types import StructType
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                yield from leaves(f.dataType, prefix + [f.name])
        else:
            yield prefix
    dtype = parsed.schema[root].dataType
    cols = [F.col(".".join([root] + p)).alias(sep.join(p)) for p in leaves(dtype, [])]
    return parsed.select(*[c for c in df.columns if c != col], *cols)


def row_hash(df: DataFrame, cols: list[str], out: str = "row_hash") -> DataFrame:
    """A stable 64-bit fingerprint of the listed columns (independent of partitioning)."""
    return df.withColumn(out, F.xxhash64(*cols))


def sample_groups(df: DataFrame, by: list[str], n: int | None = None, frac: float | None = None,
                  seed: int = 0, key: list[str] | None = None) -> DataFrame:
    """Sample each group: exactly ``n`` rows (by a seeded hash order) or each row with probability ``frac``."""
    ident = [F.col(c) for c in (key or df.columns)]
    h = F.xxhash64(*ident, F.lit(seed))
    if frac is not None:
        u = h.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
        return df.where(u < frac)
    return (df.withColumn("_h", h).withColumn("_rk", F.row_number().over(Window.partitionBy(*by).orderBy("_h")))
            .where(F.col("_rk") <= n).drop("_h", "_rk"))


def weighted_sample(df: DataFrame, by: list[str], weight: str, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Draw ``fraction`` of each group's rows without replacement, each draw with chances in proportion to ``weight``.

    The number drawn is rounded, halves to even. Every row gets a random time that is
    exponential with its weight as rate; the first to arrive are the draws. Times depend on ``key`` and ``seed`` only, and
    a row's place is counted in buckets of time, so a group may hold any share of all rows. Rows without a
    weight above 0 are left out.
    """
    u = (F.xxhash64(*key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) + 0.5) / F.lit(float(1 << 53))
    timed = df.where(F.col(weight) > 0).withColumn("_time", -F.log(u) / F.col(weight).cast("double"))
    timed = timed.withColumn("_b", F.floor(16 * F.log2("_time")))
    sizes = timed.groupBy(*[F.col(c).alias(f"_s_{c}") for c in by]).agg(
        F.bround(F.count(F.lit(1)) * F.lit(Decimal(str(fraction))), 0).alias("_draws"))
    placed = O.row_positions(timed, by, "_b", [F.col("_time"), *[F.col(c) for c in key]], "_place")
    drawn = placed.join(sizes, _and([F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in by] or [F.lit(True)]))
    return drawn.where(F.col("_place") < F.col("_draws")).select(*df.columns)


def business_days(start: Column, end: Column, holidays: list[str] | None = None) -> Column:
    """Array of Monday-to-Friday dates from ``start`` to ``end`` that are not holidays."""
    hol = F.array(*[F.lit(h).cast("date") for h in holidays]) if holidays else F.array().cast("array<date>")
    return F.filter(F.sequence(start, end), lambda d: (F.weekday(d) < 5) & ~F.array_contains(hol, d))


def rolling_weighted(df: DataFrame, by: list[str], bucket: str, order: list[Column], value: str,
                     weights: list[float], out: str, min_periods: int | None = None) -> DataFrame:
    """Weighted mean over each row and its ``len(weights) - 1`` predecessors.

    ``weights`` run from the oldest to the current row; rows with a null
    value are left out of both sums. Frames come from the bucketed rolling
    window, so no key is gathered in one task.
    """
    n = len(weights)
    need = n if min_periods is None else min_periods
    framed = O.rolling_rows(df, by, bucket, order, n, {"_frame": F.collect_list(F.struct(F.col(value).alias("v")))})
    w_sql = "array(" + ", ".join(repr(float(x)) for x in weights) + ")"
    expr = (f"aggregate(sequence(1, size(_frame)), named_struct('s', 0D, 'w', 0D, 'n', 0), "
            f"(acc, i) -> CASE WHEN _frame[i - 1].v IS NULL THEN acc ELSE named_struct("
            f"'s', acc.s + {w_sql}[{n} - size(_frame) + i - 1] * _frame[i - 1].v, "
            f"'w', acc.w + {w_sql}[{n} - size(_frame) + i - 1], 'n', acc.n + 1) END)")
    framed = framed.withColumn("_acc", F.expr(expr))
    res = F.when(F.col("_acc.n") >= need, F.col("_acc.s") / F.col("_acc.w"))
    return framed.withColumn(out, res).drop("_frame", "_acc")


def decayed_sums(df: DataFrame, by: list[str], bucket: str, order: list[Column], known: Column, alpha: float,
                 sums: dict[str, Column], squared: dict[str, Column] | None = None) -> DataFrame:
    """Sums over each row and those before it in its key, a row ``k`` places back weighing ``d^k``, with ``d = 1 - alpha``.

    ``squared`` sums weigh ``d^2k``. Rows where ``known`` is false add nothing. While such rows follow, all sums may
    share a common factor, and the ``squared`` ones its square, so only ratios of the results have a meaning;
    they keep it over any number of such rows.

    Rows are numbered per key and cut into chunks. Inside a chunk the sums are
    running sums of values scaled by ``d^-(p - start)``, at most 1e100 (1e200 squared).
    Each chunk's sums at its end also take in the chunks before it whose weight
    shows in double precision; a row gets the sums of the last earlier chunk
    that has any, however many unknown rows lie between.
    """
    import math
    d = 1.0 - alpha
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must be in (0, 1]")
    powers = dict.fromkeys(["_weight", *sums], 1) | dict.fromkeys(squared or {}, 2)
    values = {"_weight": F.lit(1.0)} | sums | (squared or {})
    size = 1 if d == 0.0 else max(1, min(10_000_000, math.ceil(100.0 / -math.log10(d))))

    def decay(steps: Column, name: str) -> Column:
        return F.pow(F.lit(d ** powers[name]), steps) if d > 0 else F.when(steps == 0, 1.0).otherwise(0.0)

    p = O.row_positions(df, by, bucket, order, "_p").withColumn("_c", F.floor(F.col("_p") / size).cast("long"))
    p = p.withColumn("_k", (F.col("_p") - F.col("_c") * size).cast("double"))
    w = Window.partitionBy(*by, "_c").orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
    up = {n: F.sum(F.when(known, decay(-F.col("_k"), n) * v).otherwise(0.0)).over(w) for n, v in values.items()}
    p = p.withColumn("_up", F.struct(*[v.alias(n) for n, v in up.items()]))
    p = p.withColumn("_own", F.struct(*[(decay(F.col("_k"), n) * F.col("_up")[n]).alias(n) for n in values])).drop("_up")
    reach = 1 if d == 0.0 else 1 + math.ceil(100.0 / (-math.log10(d) * size))
    chunks = Window.partitionBy(*by).orderBy("_c")
    ends = (p.groupBy(*by, "_c").agg(F.max_by("_own", F.col("_p")).alias("_end"))
            .withColumn("_near", F.collect_list(F.struct("_c", "_end")).over(chunks.rowsBetween(-reach, 0))))
    state = F.aggregate("_near", F.struct(*[F.lit(0.0).alias(n) for n in values]), lambda acc, e: F.struct(*[
        (acc[n] + decay((F.col("_c") - e["_c"]) * size, n) * e["_end"][n]).alias(n) for n in values]))
    ends = ends.withColumn("_state", F.when(F.col("_end._weight") > 0, F.struct("_c", state.alias("s"))))
    ends = ends.select(*[F.col(c).alias(f"_e_{c}") for c in by], F.col("_c").alias("_e_c"), F.last("_state", ignorenulls=True)
                       .over(chunks.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    cond = _and([F.col(c).eqNullSafe(F.col(f"_e_{c}")) for c in by] + [F.col("_c") == F.col("_e_c")])
    steps = F.col("_k") + 1 + (F.col("_c") - 1 - F.col("_before._c")) * size

    def total(n: str) -> Column:
        own, before = F.col("_own")[n], F.col("_before.s")[n]
        return F.when(F.col("_own._weight") > 0, own + F.coalesce(decay(steps, n) * before, F.lit(0.0))).otherwise(before)

    res = p.join(ends, cond, "left")
    return res.select(*df.columns, *[total(n).alias(n) for n in values if n != "_weight"])


def ewm_mean(df: DataFrame, by: list[str], bucket: str, order: list[Column], value: str, alpha: float,
             out: str) -> DataFrame:
    """Adjusted exponentially weighted mean per key (weights by position; nulls skipped).

    ``y_t = sum d^(t-i) x_i / sum d^(t-i)`` over earlier non-null values, with ``d = 1 - alpha``.
    """
    known = F.col(value).isNotNull()
    res = decayed_sums(df, by, bucket, order, known, alpha, {"_n": F.col(value), "_d": F.lit(1.0)})
    return res.withColumn(out, F.col("_n") / F.when(F.col("_d") > 0, F.col("_d"))).drop("_n", "_d")


def ewm_moments(df: DataFrame, by: list[str], bucket: str, order: list[Column], x: str, y: str, alpha: float,
                prefix: str = "ewm_") -> DataFrame:
    """Exponentially weighted moments of two columns per key: means, variances, covariance and correlation so far.

    Adds ``<prefix>mean_x``, ``mean_y``, ``var_x``, ``var_y``, ``cov`` and ``corr``. Weights are those of ``ewm_mean``;
    rows with a null in either column are skipped. With ``W`` the sum of the weights and ``V`` that of their
    squares, variances and covariance are the weighted sums of products of deviations times ``W / (W^2 - V)``, the unbiased form. They are
    null for the first known row; the correlation also while a column has had one value only. Deviations are taken
    from each key's first known row, so a column without change has a variance of exactly 0. Where a column has moved
    from there by a million times its deviation since, about four digits of the variance remain.
    """
    known = F.col(x).isNotNull() & F.col(y).isNotNull()
    first = df.where(known).groupBy(*by).agg(F.min_by(F.struct(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")),
                                                      F.struct(*order)).alias("_first"))
    first = first.select(*[F.col(c).alias(f"_f_{c}") for c in by], "_first")
    both = df.join(first, _and([F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in by] or [F.lit(True)]), "left").select(*df.columns, "_first")
    dx, dy = F.col(x) - F.col("_first.x"), F.col(y) - F.col("_first.y")
    sums = {"_w": F.lit(1.0), "_x": dx, "_y": dy, "_xx": dx * dx, "_yy": dy * dy, "_xy": dx * dy}
    s = decayed_sums(both, by, bucket, order, known, alpha, sums, {"_v": F.lit(1.0)})
    w = F.when(F.col("_w") > 0, F.col("_w"))
    spare = w * w - F.col("_v")
    scale = F.when(spare > 1e-12 * w * w, w / spare)
    xx, yy, xy = (F.col(f"_{a}{b}") - F.col(f"_{a}") * F.col(f"_{b}") / w for a, b in ("xx", "yy", "xy"))
    xx, yy = F.greatest(xx, F.lit(0.0)), F.greatest(yy, F.lit(0.0))
    out = {"mean_x": F.col("_first.x") + F.col("_x") / w, "mean_y": F.col("_first.y") + F.col("_y") / w, "var_x": xx * scale,
           "var_y": yy * scale, "cov": xy * scale, "corr": F.when((xx > 0) & (yy > 0), xy / F.sqrt(xx * yy))}
    return s.select(*df.columns, *[v.alias(prefix + n) for n, v in out.items()])
