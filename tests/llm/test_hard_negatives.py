import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipstat.llm.hard_negatives import hard_negatives, threshold_join

ROW = "vec_id long, embedding array<float>, label int, extra string"


def by_hand(rows, anchor, k=5):
    """Every anchor against every row, in plain integers."""
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in filter(lambda r: anchor(r[0]), usable):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in usable if len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:k]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows, work, anchor):
    df = spark.createDataFrame([(*r, "x") for r in rows], ROW)
    return sorted(map(tuple, hard_negatives(df, anchor, work).collect()))


@pytest.mark.parametrize("reach", [0.95, 0.6, 0.1, 0.0, -0.5, -np.inf])
def test_join_finds_all_pairs_above_the_threshold(reach):
    random = np.random.default_rng(5)
    vectors = np.floor(256 * random.normal(size=(700, 30)) * np.geomspace(1, 0.01, 30) * random.uniform(0, 1, (700, 1)))
    anchors = np.vstack((vectors[:40], np.zeros((1, 30))))
    all_scores = anchors @ vectors.T
    least = reach * all_scores.max(axis=1) if np.isfinite(reach) else np.full(41, reach)
    a, v, score = threshold_join(anchors, vectors, least)
    assert set(zip(a.tolist(), v.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(all_scores >= least[:, None]))))
    assert (score == all_scores[a, v]).all()


def test_equals_brute_force(spark, work):
    random = np.random.default_rng(7)
    centres = random.normal(size=(6, 12))
    rows = []
    for i in range(600):
        v = centres[i % 6] + random.normal(size=12) * 0.4
        rows.append((i, [float(x) for x in v / np.linalg.norm(v)], (i % 6 + (i % 5 == 0)) % 6))
    same = rows[12][1]
    rows += [(1_000 + i, same, i % 2) for i in range(300)]  # many equal vectors: ties go to the smaller id
    # Odd rows: missing parts, zeros, other lengths, large values, labels of their own.
    rows += [(2_000, None, 1), (2_010, same, None), (2_020, [None] * 12, 1), (2_030, [float("nan")] * 12, 1),
             (2_040, [float("inf")] * 12, 1), (2_050, [0.0] * 12, 1), (2_060, [], 1), (2_070, [], 2), (2_071, [], 1),
             (2_080, [0.5, 0.5], 1), (2_081, [0.5, 0.5], 1), (2_082, [0.5, 0.4], 3), (2_090, [x * 1000 for x in same], 2),
             (2_100, [-x for x in same], 77)]
    got = mined(spark, rows, work, F.col("vec_id") % 10 == 0)
    assert got == by_hand(rows, lambda i: i % 10 == 0)
    assert len(got) > 500


@pytest.mark.parametrize("rows, anchor", [([], True), ([(1, [1.0], 1), (2, [1.0], 1), (3, [1.0], 2)], False)])
def test_without_rows_or_anchors(spark, work, rows, anchor):
    assert mined(spark, rows, work, F.lit(anchor)) == []
