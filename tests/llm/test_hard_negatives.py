"""Hard negatives against a plain search over all pairs.  The vectors are made
up: some in clusters, some identical, some unusable."""

import math

import numpy as np
from pyspark.sql import functions as F

from jobloom.llm import hard_negatives


def plain(rows: list, every: int) -> set:
    usable = [(i, l, tuple(math.floor(256 * x) for x in v)) for i, l, v in rows
              if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, label, v in dict.fromkeys(usable):
        if i % every:
            continue
        scored = sorted({(-sum(a * b for a, b in zip(v, w)), j, m) for j, m, w in usable if j != i})
        for positive, j, _ in [x for x in scored if x[2] == label][:5]:
            close = [x for x in scored if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive][:5]
            found |= {(i, j, n + 1, x[1], -positive, -x[0]) for n, x in enumerate(close)}
    return found


def made_up_rows() -> list:
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(30, 8))[draw.integers(0, 30, 1500)] + 0.1 * draw.normal(size=(1500, 8))
    rows = [(n, int(draw.integers(0, 4)), list(map(float, v))) for n, v in enumerate(vectors)]
    odd = [(None, 1, [1.0]), (5001, None, [1.0]), (5002, 1, None), (5003, 1, [None]), (5004, 1, [math.nan]), (5006, 1, [math.inf]),
           (5100, 1, []), (5200, 2, [0.5, 0.5]), (5005, 3, [0.1] * 12)]
    return rows + odd + rows[:50] + [(6000 + n, n % 3, rows[0][2]) for n in range(400)]


def test_hard_negatives(spark, monkeypatch):
    rows = made_up_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("norm", F.lit("clashes"))
    for block in (hard_negatives.BLOCK, 8):
        monkeypatch.setattr(hard_negatives, "BLOCK", block)
        got = hard_negatives.mine_hard_negatives(vectors, F.col("id") % 100 == 0).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows, 100)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("id") % 100 == 0).count() == 0


def test_bounds_hold_and_rule_out_far_runs():
    draw = np.random.default_rng(2)
    centers = np.eye(8) * 200
    vectors = np.repeat(centers, 50, 0) + np.floor(draw.normal(size=(400, 8)) * 5)
    norms = np.linalg.norm(vectors, axis=1)
    directions = hard_negatives.reference_directions(vectors, 8)
    angles = hard_negatives.angles_to(vectors, norms, directions)
    anchors = hard_negatives.Anchors(np.arange(400), np.zeros(400), vectors, norms, angles)
    for lo in range(0, 400, 50):
        under, over = anchors.bounds(norms[lo:lo + 50], angles[lo:lo + 50])
        scores = vectors @ vectors[lo:lo + 50].T
        assert (under <= scores.min(1)).all() and (scores.max(1) <= over).all()
        near = np.arange(400) // 50 == lo // 50
        assert over[~near].max() < 0.5 * scores[near].min()
