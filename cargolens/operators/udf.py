"""Caller-supplied Python functions over DataFrames, run in Arrow batches.

* :func:`apply_rows` maps batches of rows with a pandas function (one
  partition at a time, no grouping).
* :func:`apply_aggregate` reduces each group, or each rolling frame, with a
  pandas Series -> scalar function.
* :func:`apply_groups` runs a table-in, table-out function on every group,
  given either a pandas DataFrame or (``arrow=True``) a pyarrow Table; the
  Arrow form skips the conversion and the hand-over per group, which
  dominate when groups are small. :func:`chain_groups` runs several in sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

from cargolens.operators import ordered as O


def apply_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every batch of rows; it returns rows of the declared ``schema``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)
    return df.mapInPandas(run, schema)


def apply_values(col: Column, fn: Callable[[pd.Series], pd.Series], return_type: str) -> Column:
    """A per-value function as a vectorised column expression."""
    return pandas_udf(fn, return_type)(col)


def _frame_series(frame) -> pd.Series:
    """The values of a list of one-field structs (Arrow gives each struct as a dict)."""
    return pd.Series([None if r is None else next(iter(r.values())) for r in frame], dtype="object")


def apply_aggregate(df: DataFrame, by: list[str], value: str, fn: Callable[[pd.Series], object],
                    return_type: str, out: str) -> DataFrame:
    """Reduce ``value`` of every group with ``fn`` (nulls included in the Series).

    The group's values are gathered JVM-side and the function then runs over
    Arrow batches of groups, one Python call per batch instead of per group.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (df.groupBy(*by).agg(F.collect_list(F.struct(F.col(value))).alias("_values"))
               .repartition(n, *by))

    def run(frames: pd.Series) -> pd.Series:
        return frames.map(lambda f: fn(_frame_series(f)))
    return grouped.select(*by, pandas_udf(run, return_type)(F.col("_values")).alias(out))


def apply_rolling(df: DataFrame, by: list[str], bucket: str, order: list[Column], value: str, n: int,
                  fn: Callable[[pd.Series], object], return_type: str, out: str) -> DataFrame:
    """Reduce each row's frame of up to ``n`` rows (itself and preceding) with ``fn``.

    Frames are built JVM-side by the bucketed rolling window, then reduced
    in Arrow batches spread over the session's shuffle partitions.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rolled = O.rolling_rows(df, by, bucket, order, n, {"_frame": F.collect_list(F.struct(F.col(value)))})
    rolled = rolled.repartition(parts, *by)

    def run(frames: pd.Series) -> pd.Series:
        return frames.map(lambda f: fn(_frame_series(f)))
    return rolled.withColumn(out, pandas_udf(run, return_type)(F.col("_frame"))).drop("_frame")


def apply_groups(df: DataFrame, by: list[str], fn: Callable, schema: str, arrow: bool = False,
                 order: str | None = None) -> DataFrame:
    """Run a table-in, table-out function on every group.

    The rows are hash-partitioned on the group keys into the session's
    shuffle partition count first, so Python work is spread over that many
    tasks even when the input is small enough for Spark to merge partitions.
    With ``arrow``, groups travel many to a batch and are cut apart in Python,
    and the rows of each come sorted by the column ``order``, nulls last.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(n, *by)
    if not arrow:
        return dealt.groupBy(*by).applyInPandas(fn, schema)
    names = StructType.fromDDL(schema).names

    def starts(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(table.column("_first").to_numpy(zero_copy_only=False)) if table.num_rows else np.zeros(0, int)

    def applied(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        cuts = [*starts(table).tolist(), table.num_rows]
        rows = table.drop_columns("_first")
        done = [fn(rows.slice(a, b - a)).select(names) for a, b in zip(cuts, cuts[1:])]
        if done:
            yield from pa.concat_tables(done).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # the last group may go on in the next batch
        for batch in batches:
            if len(at := starts(batch)):
                yield from applied([*held, batch.slice(0, at[-1])])
                held = [batch.slice(at[-1])]
            else:
                held.append(batch)
        if held:
            yield from applied(held)

    first = F.row_number().over(Window.partitionBy(*by).orderBy(F.col(order).asc_nulls_last() if order else F.lit(0))) == 1
    return dealt.withColumn("_first", first).mapInArrow(run, schema)


def chain_groups(df: DataFrame, by: list[str], steps: list[tuple[Callable, str]], arrow: bool = False,
                 order: str | None = None) -> DataFrame:
    """Run several group functions one after the other on every group.

    The steps are composed and run in a single pass over each group, so the
    rows are grouped (shuffled) once; the last step's schema is the result's.
    """
    fns = [fn for fn, _ in steps]

    def composed(g):
        for fn in fns:
            g = fn(g)
        return g
    return apply_groups(df, by, composed, steps[-1][1], arrow, order)
