"""A quality classifier that needs no labels.

Heuristic labellers vote on each document: good, bad or no opinion. They
overlap and err. Expectation-maximisation over all votes estimates how often
each of them is right and how likely each combination of votes means a good
document. These likelihoods are the training labels of a linear scorer over
hashed features of the whole text, which then judges every document, also
those on which no labeller has an opinion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.arrow import slices, texts
from cargolens.llm.shingles import pieces

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(w.encode() for w in """the of and to a in is that it for was on with as at by be this from are or
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an
    le la les de des et un une du que qui dans pour par sur au avec est ce pas
    el los las y que en un una del se por con no su al lo como más""".split())
_PLAIN = bytes(range(128, 256)) + b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \t\n\r.,;:'\"-()?"
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
GOOD, NONE, BAD = 1, 0, 2
#: How often a labeller with an opinion is expected to say good and bad, for good and for bad documents: an objection
#: says much, as each kind of bad text passes most labellers. It weighs as much as this share of the documents.
PRIOR, PRIOR_WEIGHT = np.array([[0.98, 0.02], [0.6, 0.4]]), 0.5

#: The scorer's features: hashes of three neighbouring bytes, and after them one for each range of repetition.
LOG2_FEATURES, REPEAT_RANGES = 12, 16


def measures(text: bytes) -> dict[str, float]:
    """What the labellers look at, over the whole text; each is a share between 0 and 1."""
    words = same = function = distinct = symbols = upper = letters = 0
    seen, last = set(), None
    for piece in pieces(text):
        part = piece.split()
        words += len(part)
        same += sum(map(eq, part, [last, *part[:-1]]))
        function += sum(map(FUNCTION_WORDS.__contains__, piece.lower().split()))
        seen.update(part)
        last = part[-1] if part else last
        symbols += len(piece.translate(None, _PLAIN))
        capitals = len(piece) - len(piece.translate(None, _UPPER))
        upper += capitals
        letters += capitals + len(piece) - len(piece.translate(None, _LOWER))
        distinct += len(seen)
        seen.clear()
    return {"repeated": same / max(words, 1), "function": function / max(words, 1), "distinct": distinct / max(words, 1),
            "symbols": symbols / max(len(text), 1), "upper": upper / max(letters, 1), "words": words}


def _judge(value: float, good: tuple[float, float], bad: tuple[float, float]) -> int:
    return GOOD if good[0] <= value <= good[1] else BAD if bad[0] <= value <= bad[1] else NONE


#: Each labeller maps a text's measures to a vote.
LABELLERS = {
    "few repeated words": lambda m: _judge(m["repeated"], (0, 0.03), (0.2, 1)) if m["words"] > 1 else NONE,
    "function words": lambda m: _judge(m["function"], (0.15, 0.75), (0, 0.03)) if m["words"] >= 20 else NONE,
    "few symbols": lambda m: _judge(m["symbols"], (0, 0.01), (0.05, 1)),
    "few capitals": lambda m: _judge(m["upper"], (0, 0.1), (0.4, 1)) if m["words"] >= 5 else NONE,
    "varied words": lambda m: _judge(m["distinct"], (0.3, 1), (0, 0.15)) if m["words"] >= 20 else NONE,
}


def votes(text: bytes | None) -> int:
    """All labellers' votes as one number, two bits for each."""
    found = measures(text or b"")
    return sum(vote(found) << 2 * i for i, vote in enumerate(LABELLERS.values()))


@dataclass(frozen=True)
class Labels:
    """What the votes tell: ``accuracy`` by labeller, and the likelihood of a good document by combined votes."""

    accuracy: dict[str, float]
    good: dict[int, float]


def weigh_votes(counts: dict[int, int], rounds: int = 100) -> Labels:
    """Expectation-maximisation over how often each combination of votes occurs.

    Labellers are taken as independent given the true class, and having no
    opinion as saying nothing about it. It starts from the plain majority, so
    that "good" keeps its meaning.
    """
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], float)
    cast = np.array([[p >> 2 * i & 3 for i in range(len(LABELLERS))] for p in patterns], int).reshape(-1, len(LABELLERS))
    given = np.stack([cast == GOOD, cast == BAD], axis=2).astype(float)  # pattern, labeller, vote
    good = 1 / (1 + np.exp(-2.0 * ((cast == GOOD).sum(1) - 2 * (cast == BAD).sum(1))))
    for _ in range(rounds):
        sides = np.stack([good, 1 - good], axis=1) * n[:, None]
        share = (sides.sum(0) + 1) / (n.sum() + 2)
        chance = np.einsum("ps,plv->slv", sides, given) + PRIOR_WEIGHT * n.sum() * PRIOR[:, None]
        chance /= chance.sum(2, keepdims=True)
        likely = np.einsum("plv,slv->sp", given, np.log(chance)) + np.log(share)[:, None]
        good = 1 / (1 + np.exp(np.clip(likely[1] - likely[0], -60, 60)))
    said = n * ((cast.T != NONE))
    right = n * np.where(cast.T == GOOD, good, np.where(cast.T == BAD, 1 - good, 0))
    accuracy = right.sum(1) / np.maximum(said.sum(1), 1)
    return Labels(dict(zip(LABELLERS, accuracy.tolist(), strict=True)), dict(zip(patterns, good.tolist(), strict=True)))


def _features(text: bytes) -> np.ndarray:
    """Hashes of all runs of three bytes of a piece."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    runs = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) if len(b) > 2 else b[:0]
    return (runs * np.uint32(2654435761)) >> np.uint32(32 - LOG2_FEATURES)


def _repeat_range(text: bytes) -> int:
    """Which range the text's share of repeated words falls in, as a feature's number."""
    same = words = 0
    for piece in pieces(text):
        part = piece.split()
        same, words = same + sum(map(eq, part[1:], part)), words + len(part)
    return (1 << LOG2_FEATURES) + min(REPEAT_RANGES - 1, int(REPEAT_RANGES * same / max(words, 1)))


def feature_counts(text: bytes) -> np.ndarray:
    """How often each feature occurs per byte of text, for training."""
    out = np.zeros((1 << LOG2_FEATURES) + REPEAT_RANGES, np.float32)
    for piece in pieces(text):
        out[:1 << LOG2_FEATURES] += np.bincount(_features(piece), minlength=1 << LOG2_FEATURES)
    out /= max(out.sum(), 1)
    out[_repeat_range(text)] = 1
    return out


@dataclass(frozen=True)
class Scorer:
    """The linear scorer: a weight for each feature, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        """How likely a document is good, from its whole text."""
        if not text:
            return 0.0
        total = count = 0
        for piece in pieces(text):
            runs = _features(piece)
            total, count = total + float(self.weights[runs].sum()), count + len(runs)
        odds = self.bias + total / max(count, 1) + float(self.weights[_repeat_range(text)])
        return float(1 / (1 + np.exp(-np.clip(odds, -60, 60))))


def train(features: np.ndarray, good: np.ndarray, steps: int = 150) -> Scorer:
    """Logistic regression on soft labels, both classes weighing the same, by adaptive gradient steps."""
    weights, bias, seen = np.zeros(features.shape[1], np.float32), 0.0, np.full(features.shape[1] + 1, 1e-8)
    share = float(np.clip(good.mean(), 1e-3, 1 - 1e-3))
    weight = (good / share + (1 - good) / (1 - share)) / (2 * len(good))
    for _ in range(steps):
        off = ((1 / (1 + np.exp(-np.clip(features @ weights + bias, -60, 60)))) - good) * weight
        slope = np.append(features.T @ off.astype(np.float32), off.sum())
        seen += slope ** 2
        step = slope / np.sqrt(seen)
        weights, bias = (weights - 0.5 * step[:-1]).astype(np.float32), float(bias - 0.1 * step[-1])
    return Scorer(weights, bias)


#: The scorer is trained on about this many documents, drawn from all of them.
SAMPLE = 4000
KEEP = 0.4


def fit(documents: DataFrame, text: str = "text", sample: int = SAMPLE) -> tuple[Scorer | None, Labels]:
    """Weigh the votes on all documents and train the scorer on a sample.

    What reaches the driver is one row for each combination of votes, and the
    features of the sample. Without any document there is no scorer.
    """
    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield pa.RecordBatch.from_arrays([pa.array([votes(x) for x in texts(part, text)], pa.int64())], ["votes"])

    counts = {r["votes"]: r["count"] for r in
              documents.where(F.length(text) > 0).select(text).mapInArrow(cast, "votes long").groupBy("votes").count().collect()}
    labels = weigh_votes(counts) if counts else Labels({}, {})
    if not counts:
        return None, labels

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            for x in texts(part, text):
                row = feature_counts(x).astype(np.float16).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([votes(x)], pa.int64()), pa.array([row], pa.binary())],
                                                 ["votes", "features"])

    drawn = F.rand(seed=1) < min(1.0, sample / sum(counts.values()))
    rows = documents.where(F.length(text) > 0).where(drawn).select(text).mapInArrow(
        count, "votes long, features binary").toArrow()
    if not rows.num_rows:
        return None, labels
    features = np.stack([np.frombuffer(x.as_buffer(), np.float16) for x in rows["features"]]).astype(np.float32)
    return train(features, np.array([labels.good[v] for v in rows["votes"].to_pylist()])), labels


def _scores(part: pa.RecordBatch, text: str, scorer: Scorer | None) -> list[float]:
    return [scorer.score(x) if scorer and x else 0.0 for x in texts(part, text)]


def scored(documents: DataFrame, scorer: Scorer | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key and ``quality``, how likely the whole text is good. Null and empty texts have quality 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(_scores(part, text, scorer), pa.float64())],
                                             [key, "quality"])

    return documents.select(key, text).mapInArrow(run, f"`{key}` {documents.schema[key].dataType.simpleString()}, quality double")


def accepted(documents: DataFrame, scorer: Scorer | None, keep: float = KEEP, text: str = "text") -> DataFrame:
    """The rows whose quality is ``keep`` or more, with all their columns. Null and empty texts go."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield part.filter(pa.array(np.array(_scores(part, text, scorer)) >= keep))

    return documents.mapInArrow(run, documents.schema)
