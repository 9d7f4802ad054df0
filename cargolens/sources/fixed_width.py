"""Fixed-width text lines to typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _field(line: Column, start: int, width: int) -> Column:
    """The text of columns ``start`` to ``start + width - 1`` (1-based), spaces trimmed, blank as null."""
    raw = F.substring(line, start, width)
    cleaned = F.btrim(raw, F.lit(" "))
    return F.when(cleaned != "", cleaned)


def parse_fixed_width(lines: DataFrame, specs: list[tuple[str, int, int, str]], line_col: str = "value") -> DataFrame:
    """Split each line by ``(name, start, width, type)`` specs; numbers use ``try_cast``."""
    line = F.col(line_col)
    cols = []
    for name, start, width, typ in specs:
        v = _field(line, start, width)
        cols.append((v.try_cast(typ) if typ != "string" else v).alias(name))
    return lines.select(*cols)


def read_fixed_width(spark: SparkSession, path: str, specs: list[tuple[str, int, int, str]]) -> DataFrame:
    """Read text files of fixed-width lines and parse them."""
    return parse_fixed_width(spark.read.text(path), specs)


# Order header layout: order number right-aligned in 1-20, house bill in 21-40, ETA in 41-63.
ORDER_HEADER_SPECS = [("order_no", 1, 20, "bigint"), ("house_bill", 21, 20, "string"),
                      ("eta_datetime", 41, 23, "string")]
