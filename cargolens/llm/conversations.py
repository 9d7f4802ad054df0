"""Repair of conversations whose turns break the order of roles, by generalised LR parsing.

A conversation is empty, or an optional system turn and then exchanges of a
user and an assistant turn. The parser follows all useful edits at once: keep,
rerole or delete a turn, insert an empty one. Its stacks share what lies below
their tops, and stacks with equal tops, which allow the same future, become
one: the cheapest, of equally cheap ones that with the least list of edits. So
a turn costs the same work wherever it stands.

Turns are sorted over all tasks and cut into segments. Each segment is parsed
from every top that may lie before it, and one short pass for each
conversation links the segments. So a conversation may hold any share of all
turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.storage import saved

#: What can lie on top of a stack; complete exchanges are reduced to one entry.
NOTHING, SYSTEM, USER, EXCHANGES = range(4)
#: The top after shifting a role, by the top before. An assistant turn completes an exchange.
SHIFT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (EXCHANGES, "u"): USER, (USER, "a"): EXCHANGES}
ACCEPTED = (NOTHING, EXCHANGES)
#: The role that an inserted or changed turn takes, by the top before it.
NEXT = {NOTHING: "user", SYSTEM: "user", EXCHANGES: "user", USER: "assistant"}
LEGAL = ("su", "ua", "au")
RECAST, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Different turns in a segment, and characters of text, unless one turn has more.
SEGMENT, SEGMENT_TEXT = 2048, 1 << 20
SPACE = " \t\n\x0b\x0c\r"

#: Cost and list of edits by the top of the stack.
Tops = dict[int, tuple[int, str]]


# ------------------------------------------------------------------ parsing

def _offer(tops: Tops, top: int, cost: int, audit: str) -> None:
    """Add a stack; of two with equal tops the lesser stays."""
    if top not in tops or (cost, audit) < tops[top]:
        tops[top] = cost, audit


def _with_inserts(tops: Tops) -> Tops:
    """Also the stacks that inserted turns lead to. More than three in a row lead back to a top at a higher cost."""
    for _ in range(3):
        for top, (cost, audit) in list(tops.items()):
            _offer(tops, SHIFT[top, NEXT[top][0]], cost + INSERT, audit + "I")
    return tops


def parse(turns: Iterable[tuple[str, str, int]], top: int = NOTHING) -> Tops:
    """The cheapest edits from the stack's ``top`` before the turns to each top after them.

    A turn is the initial of its role, its fault and how many copies of it follow. Faults are "" for
    none, "truncated", and any other for turns that must go, as the copies must.
    """
    tops = _with_inserts({top: (0, "")})
    for initial, fault, copies in turns:
        after: Tops = {}
        for top, (cost, audit) in tops.items():
            _offer(after, top, cost + DELETE, audit + "D")
            if fault in ("", "truncated"):
                kept = cost + (TRUNCATED if fault else 0)
                if (top, initial) in SHIFT:
                    _offer(after, SHIFT[top, initial], kept, audit + "K")
                _offer(after, SHIFT[top, NEXT[top][0]], kept + RECAST, audit + "R")
        tops = _with_inserts({t: (c + DELETE * copies, a + "D" * copies) for t, (c, a) in after.items()})
    return tops


def repaired(turns: list[tuple[str, str, int]], audit: str, top: int = NOTHING) -> Iterator[str]:
    """The turns as ``role:text`` after the edits of ``audit``. A turn here is its role, its text and its further copies."""
    rows, skip = iter(turns), 0
    for edit in audit:
        if edit == "I":
            yield NEXT[top] + ":"
            top = SHIFT[top, NEXT[top][0]]
        elif skip:
            skip -= 1
        else:
            role, text, skip = next(rows)
            if edit != "D":
                role = role if edit == "K" else NEXT[top]
                yield f"{role}:{text}"
                top = SHIFT[top, role[0]]


# ------------------------------------------------------------------ segments

def fault_of(text: str, again: bool) -> str:
    words = text.rstrip(SPACE)
    return "blank" if not words else "duplicate" if again else "" if words[-1] in ".!?" else "truncated"


def _segment(rows: list[dict], tops: Iterable[int]) -> dict:
    """Counts of one segment, and its cheapest edits from each of ``tops``."""
    faults = [fault_of(r["text"], r["again"]) for r in rows]
    turns = [(r["role"][:1], f, r["copies"] - 1) for r, f in zip(rows, faults, strict=True)]
    numbers = [r["turn"] for r in rows if r["turn"] is not None]
    copies = sum(t[2] for t in turns)
    blank = sum(r["copies"] for r, f in zip(rows, faults, strict=True) if f == "blank")
    repeats = sum(c + (f == "duplicate") for _, f, c in turns if f != "blank")
    return {"blank": blank, "duplicate": repeats, "truncated": faults.count("truncated"),
            "illegal": copies + sum(a[0] + b[0] not in LEGAL for a, b in zip(turns, turns[1:], strict=False)),
            "first_role": turns[0][0], "last_role": turns[-1][0], "first_turn": numbers[0] if numbers else None,
            "last_turn": numbers[-1] if numbers else None, "turns": len(set(numbers)),
            "rows": [{"role": r["role"], "text": r["text"], "copies": r["copies"] - 1} for r in rows],
            "edits": [{"before": top, "after": after, "cost": cost, "audit": audit}
                      for top in tops for after, (cost, audit) in parse(turns, top).items()]}


SEGMENT_TYPE = ("part long, number long, blank long, duplicate long, truncated long, illegal long, first_role string, "
                "last_role string, first_turn long, last_turn long, turns long, "
                "rows array<struct<role: string, text: string, copies: long>>, "
                "edits array<struct<before: long, after: long, cost: long, audit: string>>")
_LONG = pa.int64()
_SEGMENT_ARROW = [("part", _LONG), ("number", _LONG), ("blank", _LONG), ("duplicate", _LONG), ("truncated", _LONG),
                  ("illegal", _LONG), ("first_role", pa.string()), ("last_role", pa.string()), ("first_turn", _LONG),
                  ("last_turn", _LONG), ("turns", _LONG),
                  ("rows", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("copies", _LONG)]))),
                  ("edits", pa.list_(pa.struct([("before", _LONG), ("after", _LONG), ("cost", _LONG), ("audit", pa.string())])))]


def _dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _segments(turns: DataFrame, key: str) -> DataFrame:
    """Sorted turns as segments. Only where a segment may go on from another is it parsed from all tops."""
    kind = turns.schema[key].dataType.simpleString()
    arrow = pa.schema([("key", pa.string() if kind == "string" else _LONG), *_SEGMENT_ARROW])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for conversation, rows in groupby(_dicts(batches), lambda r: r["key"]):
            held, size, open_ = [], 0, number == 0
            for row in chain(rows, [None]):
                if held and (row is None or len(held) == SEGMENT or size > SEGMENT_TEXT):
                    found = _segment(held, range(4) if open_ else [NOTHING])
                    yield pa.RecordBatch.from_pylist([{"key": conversation, "part": part, "number": number, **found}], arrow)
                    held, size, number, open_ = [], 0, number + 1, True
                if row is not None:
                    held.append(row)
                    size += len(row["text"])

    return turns.withColumnRenamed(key, "key").mapInArrow(run, f"key {kind}, {SEGMENT_TYPE}")


def _linked(segments: Iterator[dict]) -> dict:
    """One conversation from its segments in order. Each stack carries a digest of what it has repaired."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0)
    tops, role, first, last = {NOTHING: (0, "", hashlib.sha256(), False)}, None, None, None
    for s in segments:
        for name in counts:
            counts[name] += s[name]
        counts["illegal"] += role is not None and role + s["first_role"] not in LEGAL
        counts["turns"] -= last is not None and last == s["first_turn"]
        role, first, last = s["last_role"], s["first_turn"] if first is None else first, s["last_turn"] if last is None or s[
            "last_turn"] is not None else last
        best: dict = {}
        for e in s["edits"]:
            if e["before"] in tops:
                cost, audit = tops[e["before"]][:2]
                step = cost + e["cost"], audit + e["audit"], e["before"], e["audit"]
                if e["after"] not in best or step < best[e["after"]]:
                    best[e["after"]] = step
        rows = [(r["role"], r["text"], r["copies"]) for r in s["rows"]]
        after = {}
        for top, (cost, audit, before, edits) in best.items():
            digest, begun = tops[before][2].copy(), tops[before][3]
            for line in repaired(rows, edits, before):
                digest.update(("\n" * begun + line).encode())
                begun = True
            after[top] = cost, audit, digest, begun
        tops = after
    cost, audit, digest, _ = min((tops[t] for t in ACCEPTED if t in tops), key=lambda t: t[:2])
    turns = counts.pop("turns")
    return {"gaps": last - first + 1 - turns if turns else 0, **counts, "cost": cost, "audit": audit,
            "repaired_sha256": digest.hexdigest()}


def repair(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of each conversation: key, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256.

    ``turns`` has the key, turn (a number), role and text. They are sorted by
    turn, those without one first; within a turn by role, then text. Null roles and
    texts count as one space. The first of these faults counts for a turn: it is
    blank, repeats role and text of an earlier one, or doesn't end with a mark
    of its last sentence. ``gaps`` are missing turn numbers, ``illegal`` counts
    neighbours whose roles can't follow each other. Roles are told by their
    first letter; a turn without a role can't be kept as it is.

    Blank and repeated turns must be deleted. ``audit`` lists the initials of the edits, and
    ``repaired_sha256`` is of the repaired turns as lines ``role:text``.
    ``conversations`` names conversations to list even if they have no turns: with
    zeros, no edits and the digest of an empty text. Other columns are not used.
    """
    space = F.lit(" ")
    kind = "string" if turns.schema[key].dataType.simpleString() == "string" else "bigint"
    rows = turns.select(F.col(key).cast(kind).alias(key), F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    rows = (rows.groupBy(key, "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("digest", F.sha2(F.concat(F.col("role"), F.lit("\0"), F.col("text")), 256)))
    repeated = (rows.groupBy(F.col(key).alias("of"), F.col("digest").alias("same")).agg(
        F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1"))
    marked = rows.join(repeated, F.col(key).eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left").select(
        key, "turn", "role", "text", "copies", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("again"))
    order = [F.col(key), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    segments = saved(_segments(marked.repartitionByRange(*order).sortWithinPartitions(*order), key), "segments")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    arrow = pa.schema([("key", pa.string() if kind == "string" else _LONG), *((n, _LONG) for n in counts),
                       ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, parts in groupby(_dicts(batches), lambda r: r["key"]):
            yield pa.RecordBatch.from_pylist([{"key": conversation, **_linked(parts)}], arrow)

    found = (segments.repartition("key").sortWithinPartitions("key", "part", "number").mapInArrow(
        run, f"key {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
             "repaired_sha256 string").withColumnRenamed("key", key))
    if conversations is None:
        return found
    listed = conversations.select(F.col(key).alias("listed")).distinct()
    zeros = {n: F.coalesce(n, F.lit(0)) for n in counts}
    return listed.join(found, F.col("listed").eqNullSafe(F.col(key)), "left").withColumns(
        zeros | {"audit": F.coalesce("audit", F.lit("")), "repaired_sha256": F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)),
                 key: F.col("listed")}).select(*found.columns)
