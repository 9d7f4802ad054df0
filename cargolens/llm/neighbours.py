"""Approximate nearest neighbours by stable projections and kd-trees.

Gaussian projections to a few dimensions keep distances up to a factor whose
square, times the number of dimensions, follows the chi-square distribution.
The index holds every vector in blocks, each sorted into the leaves of a
kd-tree over the projected vectors. A search walks the leaves from the
nearest on and compares the original vectors in them, until the chi-square
distribution makes it unlikely that any vector further out in the projection
is closer than those found.

Nearness is the inner product. One more coordinate gives all indexed vectors
the same length, and with it the largest inner product is the smallest
distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.storage import saved

DIMENSIONS = 8
LEAF = 64
#: Vectors in a block of the index, and queries in a pack; a task holds one of each.
BLOCK, PACK = 8192, 1024
CONFIDENCE = 0.97
SEED = 20240229


def chi_square_quantile(share: float, dimensions: int = DIMENSIONS) -> float:
    """The value below which ``share`` of the chi-square distribution lies, for an even number of dimensions."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def projections(length: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((length, DIMENSIONS))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers in leaves of at most LEAF points, by halving the widest dimension at its median."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        spread = np.ptp(points[rows], axis=0)
        half = len(rows) // 2
        order = np.argpartition(points[rows, int(spread.argmax())], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return leaves


def search_block(vectors: np.ndarray, queries: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, rows of its nearest vectors in the block, and their number: (query, candidate), -1 beyond.

    ``longest`` is the largest length of any indexed vector.
    """
    lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    points = np.hstack([vectors, lift[:, None]]) @ (axes := projections(vectors.shape[1] + 1))
    scale = longest / np.sqrt((queries ** 2).sum(1))
    scaled = queries * scale[:, None]
    targets = scaled @ axes[:-1]
    leaves = kd_leaves(points)
    low, high = (np.stack([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    apart = sum(np.square(np.maximum(0, np.maximum(low[:, i] - targets[:, i, None], targets[:, i, None] - high[:, i])))
                for i in range(DIMENSIONS))
    order, limit = np.argsort(apart, axis=1), chi_square_quantile(CONFIDENCE)
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        nearest = order[active, step]
        # All vectors still to come lie at least this far away in the projection.
        reach = 2 * longest ** 2 - 2 * best[active].min(axis=1)
        active = active[~(apart[active, nearest] >= limit * np.maximum(reach, 0)) | np.isinf(reach)]
        if not len(active):
            break
        nearest = order[active, step]
        by_leaf = np.argsort(nearest, kind="stable")
        active, nearest = active[by_leaf], nearest[by_leaf]
        scores, rows = np.full((len(active), LEAF), -np.inf), np.full((len(active), LEAF), -1)
        starts = np.flatnonzero(np.concatenate([[True], nearest[1:] != nearest[:-1]]))
        for start, stop in zip(starts, [*starts[1:], len(active)], strict=True):
            leaf = leaves[nearest[start]]
            scores[start:stop, :len(leaf)] = scaled[active[start:stop]] @ vectors[leaf].T
            rows[start:stop, :len(leaf)] = leaf
        scores, rows = np.hstack([best[active], scores]), np.hstack([found[active], rows])
        top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        best[active], found[active] = np.take_along_axis(scores, top, 1), np.take_along_axis(rows, top, 1)
    return found


def _packed(rows: DataFrame, group: str) -> DataFrame:
    """All (id, vector) of a group as one row: (group, ids, vectors), both packed."""
    def pack(table: pa.Table) -> pa.Table:
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.table({group: table[group].slice(0, 1), "ids": pa.array([table["id"].to_numpy().tobytes()], pa.binary()),
                         "vectors": pa.array([vectors.tobytes()], pa.binary())})

    return rows.groupBy(group).applyInArrow(pack, f"{group} long, ids binary, vectors binary")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors found nearest to each query: (query_id, rank, vec_id, score), ranks from 1.

    Both tables have an integer key and an array of numbers. ``score`` is the
    inner product in double precision; equal scores rank by smaller key. A
    query never finds the row with its own key. With fewer than ``k`` others,
    all are returned. Vectors that are null, zero, of another length than most,
    or hold null or non-finite components take no part, nor do rows without a
    key. Repeated rows count once. Other columns are not used.

    Of exactly equal vectors only the ``k + 1`` smallest keys can be among
    anyone's nearest, so the index keeps those and no others.
    """
    def clean(df: DataFrame) -> DataFrame:
        usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & usable & F.exists("vector", lambda x: x != 0)))

    indexed, asked = clean(vectors), clean(queries)
    length = indexed.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return asked.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                            F.lit(0.0).alias("score")).limit(0)
    same = Window.partitionBy("vector").orderBy("id")
    indexed = (indexed.where(F.size("vector") == length["n"]).withColumn("copy", F.dense_rank().over(same))
               .where(F.col("copy") <= k + 1).select("id", "vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    stats = indexed.agg(F.count(F.lit(1)), F.sqrt(F.max(squares))).first()
    blocks, longest, width = -(-stats[0] // BLOCK), stats[1], length["n"]
    index = saved(_packed(indexed.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "block"), "vector-index")
    asked = asked.where(F.size("vector") == width)
    packs = _packed(asked.withColumn("pack", F.pmod(F.xxhash64("id"), F.lit(-(-max(asked.count(), 1) // PACK)))), "pack")
    pairs = packs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.col("ids").alias("asked"), F.col("vectors").alias("wanted"), F.col("block").cast("long").alias("block")).join(
        index, "block")

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, asked_ids = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int64) for c in ("ids", "asked"))
                held, wanted = (np.frombuffer(batch.column(c)[row].as_buffer(), np.float64).reshape(-1, width)
                                for c in ("vectors", "wanted"))
                # Twice as many as asked for, as sums in another order may swap equal vectors at the end.
                found = search_block(held, wanted, longest, min(2 * (k + 1), len(held)))
                query, place = np.nonzero(found >= 0)
                near = found[query, place]
                score = (wanted[query] * held[near]).sum(axis=1)
                other = asked_ids[query] != ids[near]
                yield pa.RecordBatch.from_arrays([pa.array(asked_ids[query][other]), pa.array(ids[near][other]),
                                                  pa.array(score[other])], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.repartition("block", F.xxhash64("asked")).mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score").distinct())
