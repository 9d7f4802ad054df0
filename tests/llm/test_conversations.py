"""Repair of conversations against a search of all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from cargolens.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, key string, copies long"
ORDER = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """Cheapest edits by trying them all in order of cost, then of their initials."""
    seen, rows = set(), []
    for role, text in turns:
        words = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    todo, done = [(0, "", 0, "", "")], set()
    while todo:
        cost, audit, at, roles, lines = heapq.heappop(todo)
        if at == len(rows) and ORDER.fullmatch(roles):
            break
        ends = roles[-1:], "s" in roles, at
        if ends in done or (roles and not any(ORDER.fullmatch(roles + x) for x in ("", "a", "ua"))):
            continue
        done.add(ends)
        for role in ("user", "assistant"):
            heapq.heappush(todo, (cost + 3, audit + "I", at, roles + role[0], f"{lines}\n{role}:"))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(todo, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault in ("", "truncated"):
                more = 3 * (fault == "truncated")
                if role:
                    heapq.heappush(todo, (cost + more, audit + "K", at + 1, roles + role[0], f"{lines}\n{role}:{text}"))
                for new in ("user", "assistant"):
                    heapq.heappush(todo, (cost + 3 + more, audit + "R", at + 1, roles + new[0], f"{lines}\n{new}:{text}"))
    faults = [r[2] for r in rows]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(lines[1:].encode()).hexdigest())


def made_up_conversations():
    rnd = random.Random(5)
    out = {}
    for c in range(150):
        turns = []
        for turn in range(rnd.randint(0, 9)):
            role = rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            turns += [(turn + turn // 4, role, rnd.choice(["Yes.", "No?", "and then", " \n", "", "é!", "Go \t", "Well. "]))] * rnd.choice([1, 1, 1, 2, 3])
        out[c] = turns
    out[150] = [(n // 3, ["user", "assistant"][n % 2], f"{n % 70} said.") for n in range(900)]
    return out


@pytest.mark.parametrize("segment", [conversations.SEGMENT, 3])
def test_repair_is_the_cheapest(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    given = made_up_conversations()
    rows = [(c, *t, "k", 1) for c, turns in given.items() for t in turns]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in given], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()}
    assert sorted(got) == sorted(given)
    for c, turns in given.items():
        numbers = [t[0] for t in turns]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if turns else 0
        assert tuple(got[c])[1:] == (gaps, *plain_repair([t[1:] for t in sorted(turns)])), c


def test_nulls_and_empty_tables(spark):
    rows = [(1, None, "user", None, "k", 1), (1, None, None, "Hm.", "k", 1), (1, 5, "user", "Hm.", "k", 1), (None, 1, "user", "x" * 3_000_000, "k", 1)]
    got = {r.conv_id: tuple(r)[1:7] for r in conversations.repair(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {1: (0, 1, 0, 0, 2, 10), None: (0, 0, 0, 1, 0, 4)}
    assert conversations.repair(spark.createDataFrame([], TURNS)).collect() == []
