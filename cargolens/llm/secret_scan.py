"""Secrets in every version of every text, each content scanned once for each rule.

Contents are addressed by their SHA-256. A ledger in shared storage holds one
row for each content and rule version that was ever scanned, with the places
found, also if there are none. A run scans only what the ledger lacks,
appends it, and joins the ledger back to all paths that hold the content.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern (Java syntax) whose matches count if their ``group`` has ``least`` characters or more.

    Matches are taken leftmost first and do not overlap; one that is too short
    is dropped, and the search goes on after it. Change ``version`` with the
    pattern, and all contents are scanned for the rule again.
    """

    name: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1


#: Certain rules first.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
    Rule("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login", r"://[^\s/:@]+:[^\s/:@]+@", version=2),
)
CERTAIN = ("assign", "access", "hex")

LEDGER = "content string, rule string, version int, spans array<struct<start: long, end: long>>"


#: Matches whose places are added up in one go.
CHUNK = 512


def _spans(text: Column, rule: Rule) -> Column:
    """Places of a rule's matches, in code points: matches and the texts between them, laid end to end.

    Long lists are cut into chunks. First the chunks' lengths are added up, then the places within each.
    """
    pattern = F.lit(rule.pattern)
    hits = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.length(m).cast("long"))
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda g: F.length(g).cast("long"))
    none = F.array().cast("array<struct<start: long, end: long>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["hit"]
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["size"] >= rule.least, F.concat(state["spans"], found))
                        .otherwise(state["spans"]).alias("spans"))

    def walk(chunk: Column, start: Column) -> Column:
        return F.aggregate(chunk, F.struct(start.alias("at"), none.alias("spans")), add)["spans"]

    def starts(chunks: Column) -> Column:
        ends = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda n, x: n + x["gap"] + x["hit"]))
        return F.aggregate(ends, F.array(F.lit(0).cast("long")), lambda all_, n: F.concat(all_, F.array(F.get(all_, F.size(all_) - 1) + n)))

    def bound(value: Column, use) -> Column:
        """``use(value)``, with the value worked out once."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    steps = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"), sizes.alias("size"))
    cut = bound(steps, lambda s: F.transform(F.sequence(F.lit(1), F.size(s), F.lit(CHUNK)), lambda i: F.slice(s, i, CHUNK)))
    walked = F.flatten(bound(cut, lambda chunks: F.zip_with(chunks, F.slice(starts(chunks), F.lit(1), F.size(chunks)), walk)))
    return F.when(F.regexp_like(text, pattern), walked).otherwise(none)


def addressed(versions: DataFrame, text: str = "text") -> DataFrame:
    """Add ``content``, the address of each version's text; null counts as empty."""
    return versions.withColumn("content", F.sha2(F.coalesce(text, F.lit("")), 256))


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, key: str = "doc_id",
                  text: str = "text") -> None:
    """Scan the contents of ``versions`` for all rules that the ledger at this path lacks for them, and append them.

    ``versions`` has a key and a text for each version of each path. Of equal
    texts, the one with the smallest key is scanned, together with rows that
    repeat it, key included. The ledger's folder is made by ``open_ledger``.
    """
    held = addressed(versions.select(key, text), text)
    spark = versions.sparkSession
    known = spark.createDataFrame([(r.name, r.version) for r in rules], "rule string, version int")
    one = held.groupBy("content").agg(F.min(key).alias("first"))
    missing = (one.withColumn("rule", F.explode(F.array([F.lit(r.name) for r in rules]))).join(F.broadcast(known), "rule")
               .join(read_ledger(spark, ledger), ["content", "rule", "version"], "left_anti")
               .groupBy("content", "first").agg(F.collect_set("rule").alias("rules")))
    # One copy of each content is scanned; the others' texts end at this join.
    todo = held.withColumnRenamed("content", "address").join(
        missing, F.col("address").eqNullSafe(F.col("content")) & F.col(key).eqNullSafe(F.col("first")))
    found = F.array([F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"),
                              F.when(F.array_contains("rules", r.name), _spans(F.coalesce(text, F.lit("")), r)).alias("spans"))
                     for r in rules])
    (todo.select("content", F.explode(found).alias("found")).select("content", "found.*").where("spans is not null")
     .write.mode("append").parquet(ledger))


def open_ledger(spark: SparkSession, path: str) -> None:
    """Start an empty ledger in a new folder."""
    spark.createDataFrame([], LEDGER).write.parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(path)


def path_findings(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Per version: key and ``findings``, an array of (start, order, rule, end) by start, then by the rules' order.

    Places count code points, ends are exclusive. Versions without findings
    have an empty array; repeated rows each get a row.
    """
    spark = versions.sparkSession
    order = spark.createDataFrame([(i, r.name, r.version) for i, r in enumerate(rules)], "order int, rule string, version int")
    by_content = (read_ledger(spark, ledger).where(F.size("spans") > 0).join(F.broadcast(order), ["rule", "version"])
                  .select("content", F.explode("spans").alias("span"), "order", "rule").groupBy("content")
                  .agg(F.array_sort(F.collect_set(F.struct("span.start", "order", "rule", "span.end"))).alias("findings")))
    return (addressed(versions.select(key, text), text).select(key, "content").join(by_content, "content", "left")
            .select(key, F.coalesce("findings", F.array().cast(by_content.schema["findings"].dataType)).alias("findings")))


def joined(findings: Column) -> Column:
    """Findings as ``rule:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")
