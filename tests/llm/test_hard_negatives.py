"""Hard negatives against plain Python with exact integers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, dims string"


def brute_force(rows, is_anchor, positives=5, negatives=5):
    found = []
    for a, label, x in rows:
        if not is_anchor(a):
            continue
        scores = {b: sum(math.floor(256 * p) * math.floor(256 * q) for p, q in zip(x, y)) for b, _, y in rows if len(y) == len(x)}
        labels = {b: other for b, other, _ in rows}
        order = sorted(scores, key=lambda b: (-scores[b], b))
        for p in [b for b in order if b != a and labels[b] == label][:positives]:
            close = [b for b in order if labels[b] != label and 80 * scores[p] <= 100 * scores[b] <= 100 * scores[p]]
            found += [(a, p, k + 1, b, scores[p], scores[b]) for k, b in enumerate(close[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("largest, smallest", [(1 << 22, 1 << 17), (1200, 300)])
def test_equals_brute_force(spark, largest, smallest, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LARGEST", largest)
    monkeypatch.setattr(hard_negatives, "SMALLEST", smallest)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    x = (centres[rng.integers(0, 6, 300)] + rng.normal(size=(300, 12)) * 0.4).astype(np.float32)
    x[200:230] = x[0]  # ties
    x[250:260] *= 3000
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(x)] + [(900, 0, [1.0, 2.0]), (910, 0, [2.0, 2.0]), (915, 1, [1.9, 2.0]), (920, 1, []), (930, 2, [])]
    odd = [(None, 1, [1.0] * 12), (901, None, [1.0] * 12), (902, 1, None), (903, 1, [None] + [1.0] * 11), (904, 1, [math.nan] * 12), (905, 1, [math.inf] * 12), (906, 1, [3e38] * 12)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + rows[:50] + odd], SCHEMA).repartition(5)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300 and sorted(map(tuple, got)) == expected


@pytest.mark.parametrize("dims, size", [(1, 10), (64, 255), (64, 2**24), (5000, 2**20), (9000, 3)])
def test_scores_are_exact(dims, size):
    rng = np.random.default_rng(dims)
    a, b = rng.integers(-size, size + 1, (7, dims)), rng.integers(-size, size + 1, (9, dims))
    a[0], b[0], b[1] = size, size, -size
    scores = np.concatenate([s for _, s in hard_negatives.score_tiles(a, b)])
    assert (scores == a @ b.T).all()


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
