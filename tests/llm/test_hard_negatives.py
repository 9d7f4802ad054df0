"""Hard negatives against a comparison of all rows. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from cargolens.llm import hard_negatives as mining

ROWS = "vec_id long, embedding array<double>, label int, id string, block long, vectors string"


def plain(rows, anchors, k=5, percent=80):
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label, *_ in rows
              if v and label is not None and len(v) == 12 and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, own, a in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i, label) for i, label, v in usable if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == own][:k]:
            hard = [s for s in scored if s[2] != own and percent * -top <= 100 * -s[0] <= 100 * -top][:k]
            out += [(anchor, positive, r + 1, i, -top, -s) for r, (s, i, _) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("block", [mining.BLOCK, 40])
def test_equal_to_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 12))
    rows = [(i, (centres[i % 6] + rng.standard_normal(12) * (0.1 if i % 2 else 1)).tolist(), int(rng.integers(0, 4)), "x", 1, "y")
            for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 3, "x", 1, "y") for i in range(30)]
    rows += [rows[5], (500, None, 1, "x", 1, "y"), (501, [1.0] * 11 + [None], 1, "x", 1, "y"), (502, [math.nan] * 12, 1, "x", 1, "y"),
             (503, [math.inf] * 12, 1, "x", 1, "y"), (504, rows[1][1], None, "x", 1, "y"), (505, [], 1, "x", 1, "y"), (506, [0.0] * 12, 1, "x", 1, "y"),
             (507, [1.0], 1, "x", 1, "y")]
    df = spark.createDataFrame(rows, ROWS)
    got = mining.hard_negatives(df, df.where("vec_id % 5 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = plain(rows, set(range(0, 600, 5)))
    assert len(expected) > 500
    assert sorted(map(tuple, got.collect())) == expected


def test_bounds_hold_and_leave_few_rows():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-300, 300, (3000, 100))
    vectors[7] = 0
    coded = mining.CodedVectors(vectors, mining.rotations(100))
    for anchor in vectors[:20]:
        low, high = coded.bounds(anchor)
        exact = vectors @ anchor
        assert (low <= exact).all() and (exact <= high).all()
        assert not anchor.any() or mining._may_be_best(low, high, 5, -np.inf, np.inf).mean() < 0.1


def test_empty_table(spark):
    none = spark.createDataFrame([], ROWS)
    assert mining.hard_negatives(none, none).collect() == []
