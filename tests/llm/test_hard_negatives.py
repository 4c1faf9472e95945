import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldtrials.llm import hard_negatives as hn


def plain_negatives(rows, is_anchor, scale, positives, negatives, low, high):
    """All scores of all pairs, as plain Python numbers."""
    rows = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, a in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(-s, i) for s, i, other in scored if other != label and low * -p <= 100 * -s <= high * -p]
            out += [(anchor, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale, block", [(256, 4_096), (256, 7), (1e5, 4_096), (3e7, 7)])
def test_equals_comparing_all_pairs(spark, monkeypatch, scale, block):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", block)
    rng = random.Random(int(scale) + block)
    groups = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    # Near copies around a few centres, exact copies, and vectors on their own.
    vectors = [[x + rng.gauss(0, 0.02) for x in rng.choice(groups)] for _ in range(150)] + [groups[0]] * 120
    vectors += [[rng.gauss(0, 1) for _ in range(6)] for _ in range(60)]
    rng.shuffle(vectors)
    rows = [(i, rng.randrange(3), v) for i, v in enumerate(vectors)]
    rows += [(1000, None, groups[1]), (1010, 1, None), (1020, 1, [None] * 6), (1030, 1, [math.nan] * 6), (1040, 1, [math.inf] * 6),
             (1050, 1, []), (1060, 2, [0.5]), (-10, 2, groups[2])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, square int").repartition(5)
    found = hn.mine_hard_negatives(df.withColumn("vector", hn.whole_vector(F.col("embedding"), scale)), F.col("vec_id") % 10 == 0,
                                   positives=3, negatives=4, low_percent=30, high_percent=90)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0, scale, 3, 4, 30, 90)


def test_bounds_leave_most_candidates_unscored(monkeypatch):
    rng = np.random.default_rng(3)
    parent = rng.normal(size=16) * 100
    anchors = np.stack([parent, parent + rng.normal(size=16)]).round()
    rows = (rng.normal(size=(5_000, 16)) * 100).round()
    exact = anchors @ rows.T
    low, high = np.full(2, np.quantile(exact[0], 0.99)), np.full(2, np.inf)
    edge = np.array([0, np.linalg.norm(anchors[0] - anchors[1])])
    scores = hn.tree_scores(anchors, np.array([-1, 0]), edge, rows, low, high)
    wanted = exact >= low[:, None]
    assert (scores[wanted] == exact[wanted]).all()
    assert np.isinf(scores[1]).mean() > 0.9


def test_without_anchors_or_rows(spark):
    df = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [1.0])], "vec_id long, label int, vector array<double>")
    assert hn.mine_hard_negatives(df, F.lit(False)).count() == 0
    assert hn.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hn.mine_hard_negatives(df, F.lit(True)).count() == 0
