"""Shipper and consignee parties: stacking, normalisation for matching, Unicode folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

PARTY_FIELDS = ["name", "city", "state", "zip", "country"]


def order_parties(shippers: DataFrame, consignees: DataFrame) -> DataFrame:
    """Shipper and consignee rows in one table, matched by column meaning and labelled by role."""
    s = shippers.select(F.lit("shipper").alias("role"), "order_no",
                        *[F.col(f"ship_{c}").alias(c) for c in PARTY_FIELDS])
    c = consignees.select(F.lit("consignee").alias("role"), "order_no",
                          *[F.col(f"con_{c}").alias(c) for c in PARTY_FIELDS])
    return s.unionByName(c)


def name_cleanup(shippers: DataFrame, consignees: DataFrame) -> DataFrame:
    """Names trimmed, white space collapsed, upper-cased; zips left-padded to five digits."""
    p = order_parties(shippers, consignees)
    trimmed = F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", "")
    clean = F.upper(F.regexp_replace(trimmed, r"(?U)\s+", " "))
    z = F.col("zip")
    zip5 = F.when(z.isNull() | (z == "") | (F.length(z) >= 5), z).otherwise(F.lpad(z, 5, "0"))
    return p.select("role", "order_no", clean.alias("name_clean"), zip5.alias("zip5"),
                    F.char_length(clean).cast("int").alias("name_len"))


def fold_text(text: str) -> str:
    """NFKC, full case folding, NFKC again, then outer white space removed."""
    return unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).casefold()).strip()


def _fold_series(names: pd.Series) -> pd.Series:
    return names.map(lambda v: None if v is None else fold_text(v))


def fold_names(col):
    """Column expression folding each text value (Arrow-batched)."""
    return pandas_udf(_fold_series, StringType())(col)


def name_unicode_fold(shippers: DataFrame) -> DataFrame:
    """Group shipper names that differ only in case or compatibility forms.

    Names are first reduced to distinct values with their row counts, so the
    Python folding runs once per distinct name, in Arrow batches.
    """
    names = (shippers.where(F.col("ship_name").isNotNull()).groupBy("ship_name")
             .agg(F.count(F.lit(1)).alias("_rows")))
    folded = names.withColumn("folded", fold_names(F.col("ship_name")))
    return folded.groupBy("folded").agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("rows"))
