"""Allow and block rules for URLs, matched by a sort-merge range join.

A host read from its last label to its first, each label closed by a dot, is
a key under which a host and all its subdomains lie side by side: a rule's
host covers one interval of keys, and intervals nest or lie apart. Hosts and
interval ends are sorted together. Between two neighbouring ends the same
rules are active, nested like a stack, so each end carries the stack that
holds after it and a host takes the stack of the last end before it. The
path of a URL is then compared with that stack alone.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.storage import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _stacks(rules: DataFrame) -> DataFrame:
    """Each interval end and the rules active after it: (key, stack)."""
    hosts = (rules.where("host <> ''")
             .select(host_key("host").alias("key"), F.struct(
                 (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                 "host", "path", "verdict").alias("rule"))
             .groupBy("key").agg(F.collect_set("rule").alias("own")))
    # The enclosing rules of a host are those of its own last labels, found by equality.
    labels = F.split(F.expr("left(key, length(key) - 1)"), r"\.")
    outer = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    levels = hosts.select("key", F.explode(outer).alias("outer")).join(
        hosts.select(F.col("key").alias("outer"), "own"), "outer")
    inner = F.col("outer") != F.col("key")
    stacks = levels.groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("opened"),
        F.flatten(F.collect_list(F.when(inner, F.col("own")))).alias("closed"))
    # "/" follows "." in byte order and no host holds it: it ends the interval of the key before it.
    end = F.expr("concat(left(key, length(key) - 1), '/')")
    return stacks.select("key", F.col("opened").alias("stack")).union(
        stacks.select(end.alias("key"), F.col("closed").alias("stack")))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The stack of active rules of each host: (host, stack), for distinct non-null hosts."""
    ends = _stacks(rules)
    events = (hosts.select(host_key("host").alias("key"), F.lit(1).alias("kind"), "host",
                           F.lit(None).cast(ends.schema["stack"].dataType).alias("stack"))
              .union(ends.select("key", F.lit(0), F.lit(None).cast("string"), "stack")))
    # The sweep runs in ranges of keys side by side. Written out, each row keeps its range.
    ranged = saved(events.repartitionByRange("key", "kind").withColumn("range", F.spark_partition_id()), "url-sweep")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("range").agg(F.max_by("stack", F.when(F.col("kind") == 0, F.col("key"))).alias("left"))
               .select("range", F.last("left", ignorenulls=True).over(before).alias("carried")))
    sweep = Window.partitionBy("range").orderBy("key", "kind")
    return (ranged.withColumn("active", F.last("stack", ignorenulls=True).over(sweep))
            .where("kind = 1").join(F.broadcast(carried), "range")  # one row for each range
            .select("host", F.coalesce("active", "carried").alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``rules`` has columns host, path and verdict. A rule fits a URL if its
    host is the URL's or a parent domain of it and the URL's path starts with
    the rule's path. The longest fitting rule (host and path together, then
    host) decides; equal rules with different verdicts resolve to ``block``.
    Without a fitting rule, ``rule`` is null and the verdict ``default``. A
    null URL or one without ``://`` has an empty host and path and fits no
    rule. A null path of a rule counts as empty; rules without host or
    verdict are left out. Columns of ``pages`` called host, path, rule,
    verdict or stack are replaced; repeated rows are kept.
    """
    known = rules.where("host is not null and verdict is not null").select(
        F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    parsed = pages.drop("rule", "verdict", "stack").withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    stacks = host_rules(parsed.select("host").distinct(), known)
    fits = F.array_max(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])))
    return (parsed.join(stacks, "host", "left").withColumn("stack", fits)
            .withColumns({"rule": F.concat("stack.host", "stack.path"),
                          "verdict": F.coalesce("stack.verdict", F.lit(default))}).drop("stack"))
