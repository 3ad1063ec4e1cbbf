"""Hard negatives against a plain loop over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from satflow.llm import negatives
from satflow.llm.negatives import hard_negatives


def _plain(rows, every=100, most=5):
    """The same rows by scoring every pair with Python's own whole numbers."""
    clean = {}
    for vec_id, label, vector in sorted((r[:3] for r in rows if None not in r[:3]), key=lambda r: (r[0], r[1], str(r[2]))):
        if all(x is not None and math.isfinite(x) for x in vector):
            clean.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    out = set()
    for a, (label, v) in clean.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in clean.items() if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:most]:
            fits = [s for s in scored if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score][:most]
            out |= {(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fits, 1)}
    return out


SCHEMA = "vec_id bigint, label int, embedding array<float>, tile int, size int"


@pytest.mark.parametrize("labels, spread", [(3, 0.2), (2, 3.0), (40, 0.05)])
def test_equals_all_pairs(spark, monkeypatch, labels, spread):
    monkeypatch.setattr(negatives, "BLOCK", 16)
    rng = np.random.default_rng(labels)
    heart = rng.normal(size=(labels, 6))
    rows = [(i, int(k), [float(x) for x in np.float32(heart[k] + spread * rng.normal(size=6))], 1, 2)
            for i, k in enumerate(rng.integers(0, labels, 400))]
    rows += [(1000 + i, *rows[100][1:]) for i in range(30)] + [(-100, *rows[7][1:])]
    found = [tuple(r) for r in hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), anchor_every=10).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(rows, 10)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [0.9, 0.5]), (2, 2, [0.9, 0.4]), (3, 2, [0.9]), (4, None, [1.0, 1.0]), (5, 2, None),
            (6, 2, [nan, 1.0]), (7, 2, [inf, 1.0]), (8, 2, [None, 1.0]), (None, 2, [1.0, 0.4]), (9, 2, []), (10, 2, [0.0, 0.0]),
            (1, 1, [0.9, 0.5]), (100, 3, [1e6, -1e6]), (101, 3, [1e6, 1.0]), (102, 4, [9e5, 1.0])]
    rows = [(*r, 1, 2) for r in rows]
    frame = spark.createDataFrame(rows, SCHEMA)
    # An embedding's numbers are 32 bits wide in the table.
    narrow = [(a, b, v and [None if x is None else float(np.float32(x)) for x in v]) for a, b, v, *_ in rows]
    assert {tuple(r) for r in hard_negatives(spark, frame).collect()} == _plain(narrow)
    assert hard_negatives(spark, frame.limit(0)).count() == 0


def test_blocks_are_skipped_without_loss():
    """Rows in two narrow beams: an anchor in one never needs the other."""
    ref = np.array([[1.0, 0.0], [0.0, 1.0]])
    beam = lambda at: np.array([[math.cos(at + d), math.sin(at + d)] for d in (-0.01, 0.0, 0.01)]) * 1000
    angles = lambda v: np.arccos(v @ ref.T / 1000)
    one, other = beam(0.2), beam(1.4)
    size, low, high = np.full(3, 1000.0), np.full(3, 0.8e6), np.full(3, 1e6)
    assert not negatives.overlapping(size, angles(one), low, high, size, angles(other)).any()
    assert negatives.overlapping(size, angles(one), low, high, size, angles(one)).all()
