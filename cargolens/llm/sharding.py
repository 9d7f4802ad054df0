"""Shards of near equal size by way of a fixed number of virtual slots.

A record's key decides its slot for good. Slots, not records, are dealt to
shards, by the bytes they hold; the slot-to-shard map is a small versioned
table. Rebalancing edits that map, so only the records of moved slots move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
#: Rows of a slot are numbered in this many pieces, so that no task sorts a whole slot.
PIECES = 64
EVEN = 0.01


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; rows with equal keys share a slot, null keys too."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows per slot, summed on the executors: (slot, bytes, rows)."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def deal_slots(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: each slot, largest first, to the shard with the fewest bytes so far."""
    loads, out = [(0, shard) for shard in range(shards)], {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(loads)
        out[slot] = shard
        heapq.heappush(loads, (load + sizes[slot], shard))
    return out


def rebalance(sizes: dict[int, int], current: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map for ``shards`` shards that moves few slots.

    Slots of removed shards and slots not yet in the map go to the shard with
    the fewest bytes. Then slots move from the fullest shard to the emptiest
    until the two differ by less than EVEN of an average shard, or no slot is
    small enough to narrow the gap.
    """
    out = {s: shard for s, shard in current.items() if shard < shards and s in sizes}
    loads = [0] * shards
    for s, shard in out.items():
        loads[shard] += sizes[s]
    for s in sorted(sizes.keys() - out.keys(), key=lambda s: (-sizes[s], s)):
        out[s] = min(range(shards), key=lambda x: (loads[x], x))
        loads[out[s]] += sizes[s]
    while shards > 1:
        full, empty = (f(range(shards), key=loads.__getitem__) for f in (max, min))
        gap = loads[full] - loads[empty]
        if gap <= EVEN * sum(loads) / shards:
            return out
        fitting = [s for s, shard in out.items() if shard == full and 0 < sizes[s] < gap]
        if not fitting:
            return out
        moved = min(fitting, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        loads[full] -= sizes[moved]
        loads[empty] += sizes[moved]
        out[moved] = empty
    return out


def save_map(spark: SparkSession, path: str, version: int, slot_map: dict[int, int]) -> None:
    """Append one version of the map to the table at ``path``: (version, virtual_slot, shard)."""
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    (spark.createDataFrame(rows, "version int, virtual_slot int, shard int").coalesce(1)
     .write.mode("append").parquet(path))


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the map, the latest by default: (virtual_slot, shard)."""
    versions = spark.read.schema("version int, virtual_slot int, shard int").parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select("virtual_slot", "shard")


def start_map(records: DataFrame, path: str, shards: int) -> None:
    """Measure the slots of ``records`` and store version 1 of their map in the new table ``path``.

    ``records`` has columns virtual_slot and size. At most one row for each
    slot reaches the driver, here and in ``edit_map``.
    """
    save_map(records.sparkSession, path, 1, deal_slots(_sizes(records), shards))


def edit_map(records: DataFrame, path: str, shards: int) -> None:
    """Measure the slots again and append the next version of the map, for as many or other ``shards``."""
    spark = records.sparkSession
    last = spark.read.parquet(path).agg(F.max("version")).first()[0]
    current = {r["virtual_slot"]: r["shard"] for r in read_map(spark, path, last).collect()}
    save_map(spark, path, last + 1, rebalance(_sizes(records), current, shards))


def _sizes(records: DataFrame) -> dict[int, int]:
    return {r["virtual_slot"]: r["bytes"] for r in slot_sizes(records).collect()}


def sized(df: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Add each record's virtual_slot and its size: UTF-8 bytes of the text, none for null, plus 1."""
    return df.withColumns({"virtual_slot": slot_of(F.col(key), slots=slots),
                           "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1})


def write_shards(df: DataFrame, slot_map: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write sized records as Parquet, one folder for each shard, with their position in it.

    ``slot`` counts a shard's rows from 0 without gaps: first come the rows of
    its lowest virtual slot, piece by piece, by key. A hash of key and size
    cuts slots into pieces, each a tiny fraction of the data, so no task holds
    a shard or a slot, and rows without a key spread out too. Repeated rows get
    positions of their own.
    """
    piece = ["virtual_slot", "_piece"]
    df = df.withColumn("_piece", F.pmod(F.xxhash64(F.lit(1), key, "size"), F.lit(PIECES)).cast("int"))
    in_shard = Window.partitionBy("shard").orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(*piece).agg(F.count(F.lit(1)).alias("rows"))
              .join(F.broadcast(slot_map), "virtual_slot")  # one row for each slot
              .select(*piece, "shard", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)).alias("_start")))
    in_piece = Window.partitionBy(*piece).orderBy(key)
    (df.withColumn("_nth", F.row_number().over(in_piece) - 1)
     .join(F.broadcast(starts), piece)  # at most SLOTS * PIECES rows
     .withColumn("slot", F.col("_start") + F.col("_nth")).drop("_start", "_nth", "_piece")
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The records of all shards, with columns shard and slot."""
    return spark.read.parquet(path)
