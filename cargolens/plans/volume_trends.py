"""How daily status volumes move: unusual days, and how deliveries follow pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.status import is_known, stop_of
from cargolens.operators import tables as T
from cargolens.plans.change_reports import decoded_changes


def _known_by_day(changes: DataFrame) -> DataFrame:
    """Distinct changes with a known status, and their UTC day."""
    return decoded_changes(changes).where(is_known(F.col("status"))).select("status", F.to_date("arrival_ts").alias("day"))


def _all_days(daily: DataFrame) -> DataFrame:
    span = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).where(F.col("a").isNotNull())
    return span.select(F.explode(F.sequence("a", "b")).alias("day"))


def status_volume_alerts(changes: DataFrame, half_life: float = 7, spreads: float = 3, least: float = 0.5) -> DataFrame:
    """Daily records per status against what earlier days suggest, recent ones weighing most.

    A day's weight halves with every ``half_life`` days. ``alert`` marks days that differ from the weighted mean of
    all earlier ones by more than ``spreads`` weighted deviations and more than ``least`` records.
    """
    daily = _known_by_day(changes).groupBy("status", "day").agg(F.count(F.lit(1)).alias("records"))
    grid = daily.select("status").distinct().join(F.broadcast(_all_days(daily)))
    series = (grid.join(daily, ["status", "day"], "left").fillna(0, subset=["records"])
              .withColumn("_year", F.date_trunc("year", F.col("day"))))
    m = T.ewm_moments(series, ["status"], "_year", [F.col("day")], "records", "records", 1 - 0.5 ** (1 / half_life))
    before = Window.partitionBy("status").orderBy("day")
    m = m.select("status", "day", "records", F.lag("ewm_mean_x").over(before).alias("expected"),
                 F.sqrt(F.lag("ewm_var_x").over(before)).alias("spread"))
    off = F.abs(F.col("records") - F.col("expected"))
    return m.withColumn("alert", F.coalesce((off > spreads * F.col("spread")) & (off > least), F.lit(False)))


def pickup_delivery_link(changes: DataFrame, span: int = 14) -> DataFrame:
    """Daily pickup-side and delivery-side records, with their exponentially weighted covariance and correlation so far.

    ``span`` days weigh as in an average over so many days: each day back by ``1 - 2 / (span + 1)``.
    """
    stop = stop_of(F.col("status"))
    daily = _known_by_day(changes).groupBy("day").agg(F.count_if(stop == 1).alias("pickups"), F.count_if(stop == 2).alias("deliveries"))
    series = (_all_days(daily).join(daily, "day", "left").fillna(0, subset=["pickups", "deliveries"])
              .withColumn("_year", F.date_trunc("year", F.col("day"))))
    m = T.ewm_moments(series, [], "_year", [F.col("day")], "pickups", "deliveries", 2 / (span + 1))
    return m.select("day", "pickups", "deliveries", F.col("ewm_cov").alias("cov"), F.col("ewm_corr").alias("corr"))
