"""JSON records: request bodies into typed columns, malformed bodies kept visible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.plans.subscriptions import body_variant, string_field


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Typed subscription fields of every non-null body, with a malformed flag."""
    r = requests.where(F.col("body").isNotNull())
    v = body_variant(F.col("body"))
    bad = v.isNull()
    return r.select(
        "request_id",
        F.when(~bad, string_field(v, "EventType")).alias("event_type"),
        F.when(~bad, string_field(v, "Endpoint")).alias("endpoint"),
        F.when(~bad, string_field(v, "SharedSecret").isNotNull()).alias("shared_secret_present"),
        F.when(~bad, string_field(v, "Preference")).alias("preference"),
        bad.alias("malformed"))
