"""A Katz backoff language model over word pairs, trained on some documents and applied to all.

A word seen after the one before it in training gets its discounted share of
what followed there. Any other word gets what the discounts left over, shared
out by the words' overall frequency. Counts of one to five are discounted by
Good and Turing's estimate, larger ones by one part in ``count + 1``, so that
every context keeps something for new words. The left-over share is computed
exactly for each context: the probabilities of all words, and of one unknown
word, add up to one after every word.

Work is done in blocks of documents. A block lists its different words and
word pairs once, and the lists are cut by ranges of 64-bit hashes into
buckets. One task adds up a bucket over all blocks, and the totals, stored by
bucket, go back to the blocks that asked. So a frequent word or pair is one
entry in each block, however often it occurs, and no task holds more than a
block or a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.arrow import slices, texts
from cargolens.llm.shingles import mix, word_hashes
from cargolens.llm.storage import saved

#: Tokens in a block, unless one document has more, and entries in a bucket.
BLOCK, BUCKET = 1_500_000, 3_000_000
#: Counts up to this one are discounted by the Good-Turing estimate.
RELIABLE = 5
#: The end of a text, which counts as a token, and the place before its first word. They come first among a block's words.
END, START = 0, 1

Arrays = list[np.ndarray]


# ------------------------------------------------------------------ packing

def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, the first byte of all values first."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


# ------------------------------------------------------------------ blocks

class Block:
    """The tokens of some documents as places in the list of their different words."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, learnt: np.ndarray):
        self.words, self.tokens, self.starts = words, tokens, np.cumsum(lengths) - lengths
        self.learnt = np.repeat(learnt, lengths)
        self.before = np.concatenate([[START], tokens[:-1]]).astype(tokens.dtype)
        self.before[self.starts] = START
        self.document = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)

    @classmethod
    def of_row(cls, row: dict) -> Block:
        return cls(unpack_keys(row["words"]), unpack(row["tokens"], np.uint32), np.array(row["lengths"]),
                   ~np.array(row["held_out"], bool))

    def word_counts(self) -> np.ndarray:
        """How often each word occurs in training; for START, the number of training texts."""
        counts = np.bincount(self.tokens[self.learnt], minlength=len(self.words))
        counts[START] = self.learnt[self.starts].sum()
        return counts

    def pairs(self) -> Arrays:
        """The different pairs of a word and the one before it, sorted: keys, first place, and for each token its pair."""
        keys = mix(mix(self.words)[self.before] + self.words[self.tokens])
        return np.unique(keys, return_index=True, return_inverse=True)

    def pair_counts(self, pair: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(pair[self.learnt], minlength=n)


def _blocks(documents: DataFrame, key: str, text: str) -> DataFrame:
    def row(number: int, held: list) -> pa.RecordBatch:
        keys, out, hashes = zip(*held, strict=True)
        marks = np.array([END, START], np.uint64)
        words, tokens = np.unique(np.concatenate([marks, *hashes]), return_inverse=True)
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) + number]), pa.array([keys], pa.list_(kind)),
            pa.array([out], pa.list_(pa.bool_())), pa.array([[len(h) for h in hashes]], pa.list_(pa.int64())),
            pa.array([pack_keys(words)]), pa.array([pack(tokens[2:].astype(np.uint32))]),
            pa.array([len(words)]), pa.array([len(tokens) - 2]),
        ], ["block", "keys", "held_out", "lengths", "words", "tokens", "n_words", "n_tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for part in slices(batches, "text"):
            for one in zip(part.column("key").to_pylist(), part.column("held_out").to_pylist(), texts(part, "text"), strict=True):
                hashes = np.append(word_hashes(one[2] or b""), np.uint64(END))
                held.append((*one[:2], hashes))
                size += len(hashes)
                if size >= BLOCK:
                    yield row(number, held)
                    held, size, number = [], 0, number + 1
        if held:
            yield row(number, held)

    field = documents.schema[key].dataType
    kind = pa.string() if field.simpleString() == "string" else pa.int64()
    source = documents.select(F.col(key).cast("string" if kind == pa.string() else "long").alias("key"),
                              F.col(text).alias("text"), "held_out")
    return source.mapInArrow(run, f"block long, keys array<{'string' if kind == pa.string() else 'long'}>, "
                                  "held_out array<boolean>, lengths array<long>, words binary, tokens binary, "
                                  "n_words long, n_tokens long")


# ------------------------------------------------------------------ totals over all blocks

def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _asked(rows: DataFrame, ask: Callable[[dict], Iterator[tuple]], buckets: list[int]) -> DataFrame:
    """What each block asks of each bucket: (kind, bucket, block, keys, values).

    ``ask`` yields for a row its kind, sorted keys and arrays of values; a kind has as many buckets as ``buckets`` says.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for kind, keys, *values in ask(row):
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets[kind])) >> np.uint64(32)
                edges = np.searchsorted(bucket, np.arange(buckets[kind] + 1))
                parts = [(b, slice(*edges[b:b + 2])) for b in np.unique(bucket).tolist()]
                yield pa.RecordBatch.from_arrays([
                    pa.array([kind] * len(parts), pa.int32()), pa.array([b for b, _ in parts], pa.int64()),
                    pa.array([row["block"]] * len(parts), pa.int64()), pa.array([pack_keys(keys[p]) for _, p in parts], pa.binary()),
                    pa.array([[pack(v[p]) for v in values] for _, p in parts], pa.list_(pa.binary())),
                ], ["kind", "bucket", "block", "keys", "values"])

    return rows.mapInArrow(run, "kind int, bucket long, block long, keys binary, values array<binary>")


def _grouped(keys: Arrays) -> Arrays:
    """The order that sorts all keys, where each different key starts in it, and how often it occurs."""
    flat = np.concatenate(keys)
    order = np.argsort(flat, kind="stable")
    flat = flat[order]
    starts = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    return order, starts, np.diff(starts, append=len(flat))


def _answers(table: pa.Table, answers: Arrays, **more: pa.Array) -> pa.Table:
    return pa.table({**{c: table[c] for c in ("kind", "bucket", "block")},
                     "answer": pa.array([pack(a) for a in answers], pa.binary()), **more})


def _add_counts(table: pa.Table) -> pa.Table:
    """Totals of a bucket's counts, twice their value, plus one for the first block that counts the key at all.

    The first row also has the sum of all totals, and how many keys have a total above 0, of 1, of 2 and so on.
    """
    table = table.sort_by("block")
    keys = [unpack_keys(k) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpack(v[0], np.int64) for v in table["values"].to_pylist()])
    order, starts, sizes = _grouped(keys)
    counts = counts[order]
    totals = np.add.reduceat(counts, starts)
    counted = np.cumsum(counts > 0)
    first = (counts > 0) & (counted - np.repeat((counted - (counts > 0))[starts], sizes) == 1)
    out = np.empty(len(order), np.int64)
    out[order] = 2 * np.repeat(totals, sizes) + first
    stats = [int(totals.sum()), int((totals > 0).sum()), *(int((totals == r).sum()) for r in range(1, RELIABLE + 2))]
    return _answers(table, np.split(out, np.cumsum([len(k) for k in keys])[:-1]),
                    stats=pa.array([stats] + [None] * (table.num_rows - 1), pa.list_(pa.int64())))


def _by_block(answers: DataFrame) -> DataFrame:
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("kind", "bucket", "answer"))).alias("answers"))


def _joined(answers: list[dict], kind: int, of: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, of), *(unpack(a["answer"], of) for a in answers if a["kind"] == kind)])


# ------------------------------------------------------------------ the model

class Discounts:
    """The share of its count that a word pair keeps, by that count, which may be any array of whole numbers above 0."""

    def __init__(self, met: list[int]):
        """``met``: how many pairs occur once, twice and so on, up to ``RELIABLE`` + 1 times."""
        self.low = np.array([r / (r + 1) for r in range(RELIABLE + 1)])
        for r in range(1, RELIABLE + 1):
            if met[r - 1] and 0 < (share := (r + 1) * met[r] / (r * met[r - 1])) < 1:
                self.low[r] = share

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= RELIABLE, self.low[np.minimum(counts, RELIABLE)], counts / (counts + 1))


def _evaluate(row: dict, weight: int, keep: Discounts) -> dict:
    """Score a block's tokens as far as it can without backoff weights, and list what its pairs add to those.

    ``weight`` is what all words and the unknown one weigh together, each its count and one.
    """
    block = Block.of_row(row)
    words = _joined(row["answers"], 0, np.int64) >> 1
    found = _joined(row["answers"], 1, np.int64)
    _, place, pair = block.pairs()
    counts, first = found >> 1, (found & 1) > 0
    base = np.log10((words + 1) / weight)[block.tokens]
    known = words > 0
    known[START] = False
    times, context = counts[pair], words[block.before]
    seen = times > 0
    score = base.copy()
    score[seen] = np.log10(keep(times[seen]) * times[seen] / context[seen])

    def share(values: np.ndarray) -> np.ndarray:
        return np.bincount(block.before[place[first]], values, minlength=len(words))

    once, after = counts[first], place[first]
    taken = share(keep(once) * once / words[block.before[after]])
    lower = share(words[block.tokens[after]] + 1.0)
    open_ = ~seen & (context > 0)
    wanted = np.zeros(len(words), bool)
    wanted[block.before[open_]] = True
    listed = wanted | (taken > 0)

    def by_document(values: np.ndarray) -> list:
        return np.add.reduceat(values, block.starts).tolist()

    return {"block": row["block"], "keys": row["keys"], "held_out": row["held_out"], "lengths": row["lengths"],
            "known": by_document(known[block.tokens].astype(np.int64)), "base": by_document(base), "score": by_document(score),
            "open_document": pack(block.document[open_]),
            "open_context": pack((np.cumsum(wanted) - 1)[block.before[open_]].astype(np.uint32)),
            "contexts": pack_keys(block.words[listed]),
            "values": [pack(taken[listed]), pack(lower[listed]), pack(wanted[listed].astype(np.uint8))]}


def _backoff(weight: int) -> Callable[[pa.Table], pa.Table]:
    """Backoff weights, as logarithms, of the contexts in a bucket that blocks ask for."""
    def run(table: pa.Table) -> pa.Table:
        keys = [unpack_keys(k) for k in table["keys"].to_pylist()]
        values = table["values"].to_pylist()
        taken, lower = (np.concatenate([unpack(v[i], np.float64) for v in values]) for i in (0, 1))
        order, starts, sizes = _grouped(keys)
        left = 1 - np.add.reduceat(taken[order], starts)
        rest = (weight - np.add.reduceat(lower[order], starts)) / weight
        out = np.empty(len(order))
        out[order] = np.repeat(np.log10(left / rest), sizes)
        return _answers(table, [a[unpack(v[2], np.uint8) > 0] for a, v in
                                zip(np.split(out, np.cumsum([len(k) for k in keys])[:-1]), values, strict=True)])

    return run


def _finish(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows of a block's documents, with the backoff weights added."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                weights = _joined(row["answers"].as_py() or [], 0, np.float64)
                document, context = (unpack(row[n].as_py(), np.uint32) for n in ("open_document", "open_context"))
                score = row["score"].values.to_numpy() + np.bincount(document, weights[context], minlength=len(row["score"]))
                yield pa.RecordBatch.from_arrays(
                    [*(row[n].values for n in ("keys", "held_out", "lengths", "known", "base")), pa.array(score)], names)

    return run


def katz_scores(documents: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts by a model trained on those for which ``held_out`` is false.

    Per row of ``documents``: key, held_out, n_tokens, n_known (tokens that
    training holds), train_tokens (all tokens of training), base_score (log10
    probability by the words' frequency alone, each counted once more) and
    score (log10 probability by the model). Tokens are the words between ASCII
    white space, A-Z in lower case, and one end for each text. Null and empty
    texts have only the end. A null ``held_out`` counts as false. Repeated rows
    each get a row and each count. Keys are numbers or strings; other columns
    are not used. An empty table gives an empty result.
    """
    names = ["key", "held_out", "n_tokens", "n_known", "base_score", "score"]
    flagged = documents.select(F.col(key).alias("key"), F.col(text).alias("text"),
                               F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = saved(_blocks(flagged, "key", "text"), "token-blocks")
    size = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0)),
                      F.coalesce(F.sum(F.size(F.filter("held_out", lambda x: ~x))), F.lit(0))).first()

    def ask(row: dict) -> Iterator[tuple]:
        block = Block.of_row(row)
        yield 0, block.words, block.word_counts()
        keys, _, pair = block.pairs()
        yield 1, keys, block.pair_counts(pair, len(keys))

    counted = _asked(blocks.select("block", "held_out", "lengths", "words", "tokens"), ask, [1 + n // BUCKET for n in size[:2]])
    answer = "kind int, bucket long, block long, answer binary"
    counts = saved(counted.groupBy("kind", "bucket").applyInArrow(_add_counts, answer + ", stats array<long>"), "counts")
    stats = {r["kind"]: r[1:] for r in counts.where("stats is not null").groupBy("kind").agg(
        *(F.sum(F.get("stats", F.lit(i))) for i in range(RELIABLE + 3))).collect()}
    none = [0] * (RELIABLE + 3)
    total, different = stats.get(0, none)[0] - size[2], stats.get(0, none)[1] - (size[2] > 0)
    weight, keep = total + different + 1, Discounts(stats.get(1, none)[2:])

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield pa.RecordBatch.from_pylist([_evaluate(row, weight, keep)], schema)

    keys = blocks.schema["keys"].dataType.simpleString()
    schema = pa.schema([("block", pa.int64()), ("keys", pa.list_(pa.string() if "string" in keys else pa.int64())),
                        ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), ("known", pa.list_(pa.int64())),
                        ("base", pa.list_(pa.float64())), ("score", pa.list_(pa.float64())), ("open_document", pa.binary()),
                        ("open_context", pa.binary()), ("contexts", pa.binary()), ("values", pa.list_(pa.binary()))])
    scored = saved(blocks.drop("n_words", "n_tokens").join(_by_block(counts.drop("stats")), "block").mapInArrow(
        evaluate, f"block long, keys {keys}, held_out array<boolean>, lengths array<long>, known array<long>, "
                  "base array<double>, score array<double>, open_document binary, open_context binary, contexts binary, "
                  "values array<binary>"), "scored-blocks")

    def contexts(row: dict) -> Iterator[tuple]:
        yield 0, unpack_keys(row["contexts"]), *(unpack(v, k) for v, k in zip(
            row["values"], (np.float64, np.float64, np.uint8), strict=True))

    weights = (_asked(scored.select("block", "contexts", "values"), contexts, [1 + size[0] // BUCKET])
               .groupBy("kind", "bucket").applyInArrow(_backoff(weight), answer))
    done = scored.drop("contexts", "values").join(_by_block(weights), "block", "left").mapInArrow(
        _finish(names), f"key {keys[6:-1]}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return done.select(F.col("key").alias(key), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       "base_score", "score")
