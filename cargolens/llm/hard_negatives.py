"""Hard negatives for contrastive training: rows of other labels nearly as close to an anchor as its positives.

Vectors are scaled to whole numbers and indexed by rotated one-bit codes. A
code holds the signs of the rotated vector; the vector of signs, turned back
and stretched by the stored alignment, is the nearest to the original on its
line. What it misses is coded again under another rotation, a few times over.
An anchor's inner product with a code comes from counting common bits. The
part that no code covers is at most the product of two lengths, by Cauchy and
Schwarz, so each row's score lies in a known interval. Rows whose interval
can't reach the best ones are passed over, and all others are scored exactly.
The result is therefore exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.storage import saved

#: One-bit codes for each vector, and bits for each component of a rotated anchor.
CODES, BITS = 6, 8
#: Vectors in a block of the index.
BLOCK = 2048
SEED = 20250613
#: Scaled components beyond this could exceed 64 bits in a score.
LARGEST = 1 << 26


def rotations(length: int) -> np.ndarray:
    """A random rotation for each code, of the next multiple of 64 dimensions."""
    width = -(-length // 64) * 64
    return np.stack([np.linalg.qr(np.random.default_rng(SEED + i).standard_normal((width, width)))[0] for i in range(CODES)])


class CodedVectors:
    """Whole-number vectors with bounds on their inner products."""

    def __init__(self, vectors: np.ndarray, turns: np.ndarray):
        self.vectors, self.turns, self.width = vectors, turns, turns.shape[1]
        left = self._padded(vectors)
        self.lengths = np.linalg.norm(left, axis=1)
        bits, self.alignment = [], np.empty((len(left), len(turns)))
        for i, turn in enumerate(turns):
            turned = left @ turn.T
            self.alignment[:, i] = np.abs(turned).mean(1)
            bits.append(np.packbits(turned > 0, axis=1).view(np.uint64))
            left = left - self.alignment[:, i, None] * (np.where(turned > 0, 1.0, -1.0) @ turn)
        self.bits = np.stack(bits, 1)
        self.ones = np.bitwise_count(self.bits).sum(2, dtype=np.int64)
        self.missed = np.linalg.norm(left, axis=1)

    def _padded(self, vectors: np.ndarray) -> np.ndarray:
        out = np.zeros((len(vectors), self.width))
        out[:, :vectors.shape[1]] = vectors
        return out

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest inner product that each vector can have with an anchor."""
        turned = self.turns @ self._padded(anchor[None])[0]
        low = turned.min(1, keepdims=True)
        step = np.maximum(np.ptp(turned, axis=1, keepdims=True), 1e-9) / (2 ** BITS - 1)
        levels = np.rint((turned - low) / step).astype(np.uint8)
        error = np.abs(turned - low - step * levels).sum(1)
        planes = np.stack([np.packbits(levels >> b & 1, axis=1).view(np.uint64) for b in range(BITS)], 1)
        common = np.bitwise_count(self.bits[:, :, None] & planes).sum(3, dtype=np.int64) @ (1 << np.arange(BITS))
        # The signs' inner product: twice the sum over positive ones, less the sum over all.
        inner = 2 * (low[:, 0] * self.ones + step[:, 0] * common) - turned.sum(1)
        length = np.linalg.norm(anchor.astype(float))
        covered = np.maximum(np.abs(inner[:, -1]) - 2 * error[-1], 0) ** 2 / self.width
        middle = (self.alignment * inner).sum(1)
        slack = (2 * self.alignment * error).sum(1) + self.missed * np.sqrt(np.maximum(length ** 2 - covered, 0))
        slack += 1e-9 * (1 + self.lengths * length)
        return middle - slack, middle + slack


def _may_be_best(low: np.ndarray, high: np.ndarray, most: int, least: float, largest: float) -> np.ndarray:
    """Which rows may have one of the ``most`` highest scores from ``least`` to ``largest``."""
    fits = (high >= least) & (low <= largest)
    sure = low[(low >= least) & (high <= largest)]
    return fits & (high >= np.partition(sure, -most)[-most]) if len(sure) >= most else fits


def search(coded: CodedVectors, ids: np.ndarray, labels: np.ndarray, anchor: dict, k: int, least_percent: int) -> list[tuple]:
    """A block's best rows for one anchor: (anchor, positive, positive score, row, row's score).

    Without ``positives``, these are the ``k`` best rows of the anchor's label, as positives. Otherwise, for each
    positive, the ``k`` best of other labels whose score is from ``least_percent`` to 100 % of the positive's.
    """
    vector = np.array(anchor["vector"])
    low, high = coded.bounds(vector)
    if anchor["positives"] is None:
        fits, wanted = (labels == anchor["label"]) & (ids != anchor["id"]), [(None, None)]
    else:
        fits, wanted = labels != anchor["label"], [(p["id"], p["score"]) for p in anchor["positives"]]
    rows = np.flatnonzero(fits)
    low, high, out, scores = low[rows], high[rows], [], {}
    for positive, top in wanted:
        least, largest = (-np.inf, np.inf) if top is None else (least_percent * top / 100, top)
        if least > largest:
            continue
        if (least, largest) not in scores:
            near = rows[_may_be_best(low, high, k, least, largest)]
            exact = coded.vectors[near] @ vector
            if top is not None:
                inside = (100 * exact >= least_percent * top) & (exact <= top)
                near, exact = near[inside], exact[inside]
            best = np.lexsort((ids[near], -exact))[:k]
            scores[least, largest] = list(zip(ids[near[best]].tolist(), exact[best].tolist(), strict=True))
        out += [(anchor["id"], positive, top, *found) for found in scores[least, largest]]
    return out


_FOUND = ["anchor_id", "positive_id", "positive_score", "id", "score"]


def _blocks(rows: DataFrame, count: int) -> DataFrame:
    """All rows in blocks: (block, ids, labels, vectors), the last three packed."""
    def pack(table: pa.Table) -> pa.Table:
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.table({"block": table["block"].slice(0, 1), "vectors": pa.array([flat.tobytes()], pa.binary()),
                         **{c + "s": pa.array([table[c].to_numpy().tobytes()], pa.binary()) for c in ("id", "label")}})

    return (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count))).groupBy("block")
            .applyInArrow(pack, "block long, vectors binary, ids binary, labels binary"))


def _found(index: DataFrame, count: int, anchors: DataFrame, turns: np.ndarray, length: int, k: int, percent: int) -> DataFrame:
    """What every block finds for every anchor. A task reads a block, then the anchors one after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded = ids = labels = None
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                packed = [batch.column(c)[i].as_buffer() for c in ("vectors", "ids", "labels")]
                if packed[0] is not None:
                    vectors, ids, labels = (np.frombuffer(x, np.int64) for x in packed)
                    coded = CodedVectors(vectors.reshape(-1, length), turns)
                else:
                    anchor = {c: batch.column(c)[i].as_py() for c in ("id", "label", "vector", "positives")}
                    found += search(coded, ids, labels, anchor, k, percent)
            yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(5)], _FOUND)

    everywhere = anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))
    return (index.unionByName(everywhere, allowMissingColumns=True).repartition("block")
            .sortWithinPartitions("block", F.col("vectors").isNull()).mapInArrow(run, ", ".join(f"{c} long" for c in _FOUND)))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, scale: int = 256, k: int = 5, least_percent: int = 80,
                   key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its ``k`` best positives, the ``k`` best hard negatives: (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score), ranks from 1.

    Both tables have a key and a label, both whole numbers, and an array of
    numbers. Components are multiplied by ``scale`` and rounded down; a score is
    the inner product of the results. Positives are other rows of the anchor's
    label; negatives have another label and from ``least_percent`` to 100 % of the
    positive's score. Higher scores come first, then smaller keys. With fewer
    than ``k`` rows, all are returned; anchors and positives without any negative
    have no row. Rows take no part if their key, label or vector is null, if the vector
    is empty, of another length than most, or holds a component that is null, not finite
    or beyond 2^26 when scaled. Repeated rows count once. Other columns are not used.
    """
    def clean(df: DataFrame) -> DataFrame:
        usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / scale))
        return (df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & usable)
                .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))).distinct())

    rows, asked = clean(vectors), clean(anchors)
    most = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first() or {"n": 1, "count": 0}
    length, count = most["n"], 1 + most["count"] // BLOCK
    turns = rotations(length)
    index = saved(_blocks(rows.where(F.size("vector") == length), count), "coded-vectors")
    asked = asked.where(F.size("vector") == length)
    kind = "array<struct<id: bigint, score: bigint>>"
    found = _found(index, count, asked.withColumn("positives", F.lit(None).cast(kind)), turns, length, k, least_percent)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    positives = (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).groupBy("anchor_id")
                 .agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    known = saved(asked.join(positives, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (_found(index, count, known, turns, length, k, least_percent).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                              F.col("score").alias("negative_score")))
