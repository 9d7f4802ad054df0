"""Jobs that run caller-supplied Python functions, with the functions this package ships.

The functions below are ordinary examples of what a caller passes in; the
operators in :mod:`cargolens.operators.udf` accept any function of the same
shape.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.feed import parse_weight
from cargolens.operators import udf as U

ROW_SCHEMA = "file_path string, line_no bigint, shipper_title string, remark_chars int, remark_words int"


def describe_row_text(batch: pd.DataFrame) -> pd.DataFrame:
    """Per row: title-cased shipper name and the length of the remark in characters and words."""
    remarks = batch["remarks"]
    return pd.DataFrame({
        "file_path": batch["file_path"], "line_no": batch["line_no"],
        "shipper_title": batch["shipper_name"].map(lambda v: None if v is None else v.strip().title()),
        "remark_chars": remarks.map(lambda v: None if v is None else len(v)).astype("Int32"),
        "remark_words": remarks.map(lambda v: None if v is None else len(v.split())).astype("Int32"),
    })


def apply_rows_udf(feed: DataFrame) -> DataFrame:
    return U.apply_rows(feed.select("file_path", "line_no", "shipper_name", "remarks"), describe_row_text,
                        ROW_SCHEMA)


def median_gap_seconds(arrivals: pd.Series) -> float:
    """Median time between consecutive arrivals (seconds); None below two arrivals."""
    t = np.sort(arrivals.to_numpy(dtype="float64"))
    return float(np.median(np.diff(t))) if len(t) > 1 else None


def distinct_count(values: pd.Series) -> float:
    """Number of distinct non-null values."""
    return float(len({v for v in values if v is not None}))


def apply_aggregate_udf(changes: DataFrame) -> DataFrame:
    """Per order: a custom reducer over all its changes and over a rolling frame of three."""
    from cargolens.plans.change_reports import _arrival_order, _order_changes
    d = _order_changes(changes).withColumn("_t", F.unix_micros("arrival_ts") / 1e6)
    per_order = U.apply_aggregate(d, ["order_no"], "_t", median_gap_seconds, "double", "median_gap_seconds")
    rolled = U.apply_rolling(d, ["order_no"], "_b", _arrival_order(), "status", 3, distinct_count, "double",
                             "statuses_last3")
    return rolled.join(per_order, "order_no").select(
        "event_id", "order_no", F.col("statuses_last3").cast("int"), "median_gap_seconds")


GROUP_SCHEMA_1 = "file_path string, file_nbr string, line_no bigint, record_type string, weight double, weight_delta double"
GROUP_SCHEMA_2 = GROUP_SCHEMA_1 + ", new_so_far int"
_NEW = pa.array(["NEW"])


def weight_steps(t: pa.Table) -> pa.Table:
    """Rows of one shipment, given in file order, with the weight change from the previous row."""
    delta = pc.pairwise_diff(t.column("weight").combine_chunks(), period=1)
    return t.select(["file_path", "file_nbr", "line_no", "record_type", "weight"]).append_column(
        "weight_delta", delta)


def count_new_rows(t: pa.Table) -> pa.Table:
    """Running number of NEW rows of the shipment, its rows given in file order."""
    is_new = pc.is_in(t.column("record_type"), value_set=_NEW).cast(pa.int32())
    return t.append_column("new_so_far", pc.cumulative_sum(is_new))


def apply_groups_udf(feed: DataFrame) -> DataFrame:
    """Two chained table functions per shipment of a file (the unit a diff file carries)."""
    rows = feed.where(F.col("file_nbr").isNotNull()).select(
        "file_path", "file_nbr", "line_no", "record_type", parse_weight(F.col("weight_lb")).alias("weight"))
    return U.chain_groups(rows, ["file_path", "file_nbr"], [(weight_steps, GROUP_SCHEMA_1),
                                                            (count_new_rows, GROUP_SCHEMA_2)], arrow=True,
                          order="line_no")
