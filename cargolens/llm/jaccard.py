"""Groups of documents whose sets of word shingles overlap, by a join of parity sketches.

A set's parity sketch has one bit for each possible shingle hash, flipped by
every shingle that hashes to it. Two sketches differ in no more bits than the
sets have shingles that only one of them holds, and for a wanted Jaccard
similarity that number is bounded by the sizes. So:

1. Documents are put in bands of similar size. In a band with at most H
   differing bits, the sketch is cut into more than H parts: similar sets
   agree in at least one whole part. A part is kept as the XOR of its hashes.
2. Sets that agree in a part meet in a bucket. Folded sketches rule out most of
   the rest, as their Hamming distance is a lower bound too: short ones in the
   bucket, then for each pair left ones as long as the sets are large.
3. What remains is verified on the full sets.

Equal sets are one node throughout, so copies cost nothing extra. In a bucket
each set is first verified against its closest neighbour only. Once these
links have joined the sets into components, the second round verifies every
remaining pair that could join two components. So no link that matters is
missed, and near copies are not compared all with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.arrow import slices, texts
from cargolens.llm.bits import bit_filter, maybe_in
from cargolens.llm.components import connected_components
from cargolens.llm.shingles import mix, shingle_set
from cargolens.llm.storage import saved

#: Sets of a bucket that one task compares with each other at once; larger buckets are cut in blocks of this size.
BLOCK = 2048
#: 64-bit words of the short folded sketch.
_WORDS = 8
_LIMIT = 1 << 40


@dataclass(frozen=True)
class Likeness:
    """Which sets are alike: shingles of ``size`` words, ``percent`` of the union shared."""

    size: int
    percent: int

    def differing(self, total):
        """The most shingles that only one of two alike sets can hold, given the sum of their sizes."""
        return (100 - self.percent) * total // (100 + self.percent)

    def bands(self) -> np.ndarray:
        """The smallest size of each band. Sets alike lie in one band or in two adjacent ones."""
        edges = [1]
        while edges[-1] < _LIMIT:
            edges.append(max(edges[-1] * 3 // 2, -(-100 * edges[-1] // self.percent), edges[-1] + 1))
        return np.array(edges)


def _band_keys(hashes: np.ndarray, band: int, most: int) -> np.ndarray:
    """A key for each part of the sketch, where alike sets differ in at most ``most`` bits.

    Parts with few bits match in unrelated sets that share a phrase. Spare
    parts allow for leaving out as many: all that have up to some number of
    bits. Parts in which two sets agree have equally many, so at least one
    stays in both. Without room for that, a set keeps even its empty parts.
    """
    spare = 1 + most // 3
    parts = most + 1 + spare
    part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    bits = np.bincount(part.astype(np.int64), minlength=parts)
    ends = np.cumsum(bits)
    folded = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix(hashes))])
    kept = np.flatnonzero(bits >= np.searchsorted(np.cumsum(np.bincount(bits)), spare, "right"))
    keys = folded[ends[kept]] ^ folded[ends[kept] - bits[kept]]
    return mix(keys ^ mix((np.uint64(band) << np.uint64(40)) + kept.astype(np.uint64) + np.uint64(1)))


def sketch_keys(hashes: np.ndarray, like: Likeness, bands: np.ndarray) -> np.ndarray:
    """The bucket keys of a set, in its own band and, if alike sets may lie there, in the next."""
    n = len(hashes)
    if not n:
        return hashes
    band, out = int(np.searchsorted(bands, n, "right")) - 1, []
    for b in (band, band + 1):
        most = like.differing(2 * (int(bands[b + 1]) - 1))
        if most and (b == band or 100 * n >= like.percent * int(bands[b])):
            out.append(_band_keys(hashes, b, most))
    return np.concatenate(out) if out else hashes[:0]


def folded_sketch(hashes: np.ndarray) -> np.ndarray:
    """The parity sketch folded to as many bits as the set has members, or more, as 64-bit words."""
    width = 64 * _WORDS
    while width < len(hashes):
        width *= 2
    bits = np.bincount((mix(hashes + np.uint64(7)) & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """A folded sketch folded further, to so many words."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _node(hashes: np.ndarray) -> int:
    """One number for a whole set, signed as Spark's long."""
    total = np.add.reduce(mix(hashes ^ np.uint64(0x5851F42D4C957F2D))) + np.uint64(len(hashes))
    return int(mix(np.array([total])).view(np.int64)[0])


def profiles(documents: DataFrame, like: Likeness, key: str, text: str) -> DataFrame:
    """Per document: size of its set, node, folded sketch and bucket keys; null node and sketch for an empty set."""
    bands = like.bands()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            sets = [shingle_set(x, like.size) for x in texts(part, text)]
            yield pa.RecordBatch.from_arrays([
                part.column(key), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([folded_sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                pa.array([sketch_keys(s, like, bands).view(np.int64) for s in sets], pa.list_(pa.int64())),
            ], [key, "n_shingles", "node", "sketch", "keys"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_shingles long, node long, sketch binary, keys array<long>")


class _Buckets:
    """Which sets agree in a part of their sketches, with one document for each set."""

    def __init__(self, known: DataFrame, nodes: DataFrame, key: str):
        self.known = known.where("node is not null").select(F.xxhash64(key).alias("hash"), "node", "n_shingles", "sketch", "keys")
        self.firsts = bit_filter(nodes, F.xxhash64("first_id"))
        firsts = self.firsts

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select(["keys"]).filter(pa.array(maybe_in(firsts, batch.column("hash").to_numpy())))

        shared = saved(self.known.select("hash", "keys").mapInArrow(run, "keys array<long>")
                       .select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1"), "shared-keys")
        self.met = bit_filter(shared, F.col("key"))
        self.large = saved(shared.where(F.col("count") > BLOCK)
                           .select("key", F.ceil(F.col("count") / BLOCK).alias("blocks")), "large-buckets")

    def rows(self, only: DataFrame | None = None) -> DataFrame:
        """Rows (group, alone, block, node, n_shingles, sketch), of the nodes in ``only`` at least.

        All rows of a group are few enough for a task. Large buckets are cut in
        blocks, and every two blocks meet in a group, each block also ``alone``.
        """
        firsts, met = self.firsts, self.met
        wanted = bit_filter(only, F.col("node")) if only is not None else None

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for start, batch in ((i, b) for b in batches for i in range(0, b.num_rows, 512)):
                part = batch.slice(start, 512)
                some = maybe_in(firsts, part.column("hash").to_numpy())
                if wanted is not None:
                    some &= maybe_in(wanted, part.column("node").to_numpy())
                part = part.filter(pa.array(some))
                keys, lengths = part.column("keys").flatten().to_numpy(), part.column("keys").value_lengths().to_numpy()
                row, kept = np.repeat(np.arange(part.num_rows), lengths), maybe_in(met, keys)
                short = [fold(np.frombuffer(x, np.uint64), _WORDS).tobytes() for x in part.column("sketch").to_pylist()]
                rest = pa.RecordBatch.from_arrays([part.column("node"), part.column("n_shingles"), pa.array(short, pa.binary())],
                                                  ["node", "n_shingles", "sketch"]).take(pa.array(row[kept]))
                yield pa.RecordBatch.from_arrays([pa.array(keys[kept]), *rest.columns], ["key", *rest.schema.names])

        rows = self.known.mapInArrow(run, "key long, node long, n_shingles long, sketch binary")
        last = F.coalesce("blocks", F.lit(1)) - 1
        return (rows.join(self.large, "key", "left").withColumn("block", F.pmod(F.xxhash64("node"), last + 1))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
                .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
                        (F.col("block") == F.col("other")).alias("alone"), "block", "node", "n_shingles", "sketch"))


def _group_pairs(rows: pa.Table, like: Likeness, closest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of pairs within one group that the short sketches allow, if their labels differ.

    ``closest``: only the nearest partner of each row.
    """
    group, block, nodes, sizes, label = (rows.column(c).to_numpy() for c in ("group", "block", "node", "n_shingles", "label"))
    lone = rows.column("alone").to_numpy(zero_copy_only=False)
    sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(-1, _WORDS)
    best, partner, found = np.full(len(group), np.inf), np.full(len(group), -1), []
    for lag in range(1, len(group)):
        first = np.flatnonzero(group[lag:] == group[:-lag])
        if not len(first):
            break
        second = first + lag
        fits = (label[first] != label[second]) & (lone[first] | (block[first] != block[second]))
        small, large = np.minimum(sizes[first], sizes[second]), np.maximum(sizes[first], sizes[second])
        fits &= 100 * small >= like.percent * large
        first, second, total = first[fits], second[fits], (small + large)[fits]
        apart = np.bitwise_count(sketch[first] ^ sketch[second]).sum(axis=1, dtype=np.int64)
        fits = apart <= like.differing(total)
        first, second, apart = first[fits], second[fits], (apart / total)[fits] if len(total) else apart[fits]
        if closest:
            for one, other in ((first, second), (second, first)):
                nearer = apart < best[one]
                best[one[nearer]], partner[one[nearer]] = apart[nearer], other[nearer]
        else:
            found.append((first, second))
    if closest:
        second = np.flatnonzero(partner >= 0)
        return nodes[partner[second]], nodes[second]
    return (nodes[np.concatenate([x[i] for x in found])] if found else nodes[:0] for i in (0, 1))


def _candidates(buckets: DataFrame, like: Likeness, closest: bool) -> DataFrame:
    """Distinct pairs (a, b) of nodes, a < b, that may be alike and have different labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table) -> pa.RecordBatch:
            a, b = _group_pairs(table, like, closest)
            return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

        held = None  # the last group may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            # Copies of a set may have passed the filter; they lie side by side, and one is enough.
            group, node = table.column("group").to_numpy(), table.column("node").to_numpy()
            new = np.concatenate([[True], (group[1:] != group[:-1]) | (node[1:] != node[:-1])])[:len(group)]
            table, group = table.filter(pa.array(new)), group[new]
            cut = int(np.flatnonzero(group != group[-1])[-1]) + 1 if len(group) and group[0] != group[-1] else 0
            if cut:
                yield pairs(table.slice(0, cut).combine_chunks())
            held = table.slice(cut)
        if held is not None and held.num_rows:
            yield pairs(held.combine_chunks())

    return (buckets.repartition("group").sortWithinPartitions("group", "node").mapInArrow(run, "a long, b long")
            .distinct())


def _plausible(pairs: DataFrame, nodes: DataFrame, like: Likeness) -> DataFrame:
    """The pairs that the long folded sketches allow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right, total in zip(*(batch.column(c).to_pylist() for c in ("left", "right", "total")), strict=True):
                a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                words = min(len(a), len(b))
                kept.append(int(np.bitwise_count(fold(a, words) ^ fold(b, words)).sum()) <= like.differing(total))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    sketches = nodes.select("node", "sketch", "n_shingles")
    return (pairs.join(sketches.toDF("a", "left", "m"), "a").join(sketches.toDF("b", "right", "n"), "b")
            .select("a", "b", "left", "right", (F.col("m") + F.col("n")).alias("total")).mapInArrow(run, "a long, b long"))


def _sets(documents: DataFrame, ids: DataFrame, like: Likeness, key: str, text: str) -> DataFrame:
    """(node, shingles) of the documents in ``ids``, and of some others; one row for each node."""
    wanted = bit_filter(ids, F.xxhash64(key))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            part = part.filter(pa.array(maybe_in(wanted, part.column("hash").to_numpy())))
            sets = [s for s in (shingle_set(x, like.size) for x in texts(part, text)) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return documents.select(F.xxhash64(key).alias("hash"), text).mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


def _verified(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, like: Likeness, key: str, text: str) -> DataFrame:
    """The pairs whose full sets are alike. ``nodes`` names a document for each node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "left"):
            alike = []
            for left, right in zip(part.column("left").to_pylist(), part.column("right").to_pylist(), strict=True):
                both = np.sort(np.frombuffer(left + right, np.uint64), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                alike.append(100 * shared >= like.percent * (len(both) - shared))
            yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
    sets = saved(_sets(documents, used.select(F.col("first_id").alias(key)), like, key, text), "sets")
    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(run, "a long, b long").distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per row of ``documents``: key, n_shingles (size of its set) and component_id.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. A text with fewer words than a shingle has all of them as its one
    shingle. Two documents are linked if they share at least ``percent`` of
    the union of their sets; component_id is the smallest key that links lead
    to, its own included. Null, empty and blank texts have no shingles and no
    links. Repeated rows each get a row. Other columns are not used.
    """
    like = Likeness(shingle_words, percent)
    known = saved(profiles(documents, like, key, text), "profiles")
    nodes = saved(known.where("node is not null").groupBy("node").agg(
        F.min(key).alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "nodes")
    buckets = _Buckets(known, nodes, key)
    first = saved(_candidates(buckets.rows().withColumn("label", F.col("node")), like, closest=True), "closest")
    near = saved(_plausible(first, nodes, like), "plausible")
    links = saved(_verified(near, documents, nodes, like, key, text), "links")
    labels = connected_components(links)
    # Sets without a partner in the first round have none at all.
    met = first.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labelled = buckets.rows(met).join(labels, "node", "left").withColumn("label", F.coalesce("component", "node"))
    rest = saved(_plausible(_candidates(labelled, like, closest=False).join(near, ["a", "b"], "left_anti"), nodes, like),
                 "plausible")
    more = saved(_verified(rest, documents, nodes, like, key, text), "links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))
    roots = (nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    firsts = roots.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = roots.join(firsts, "component").select("node", "component_id")
    return (known.select(key, "n_shingles", "node").join(named, "node", "left")
            .select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id")))


def one_of_each(documents: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``documents`` with one of each group of near duplicates, the one with the smallest key.

    Rows that repeat a key are one document and stay or go together. Documents
    without shingles or without a key stay.
    """
    groups = near_duplicates(documents, key=key, **options)
    return documents.join(groups.where(F.col("component_id") != F.col(key)).select(key).distinct(), key, "left_anti")
