"""Samples of every group: exact sizes, the same rows under any partitioning, fair draws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators.sampling import sample_each_group


def test_sizes_are_exact_and_rows_do_not_depend_on_partitions(spark):
    # Made-up groups: one of 20,000 rows, small ones, and rows without a group.
    rows = spark.range(20_600).select(
        F.col("id").alias("key"), F.when(F.col("id") < 20_000, 0).when(F.col("id") < 20_007, 1).when(F.col("id") < 20_008, 2).alias("kind"))
    got = sample_each_group(rows, "kind", "key", 0.2)
    kept = {r.key: r.kind for r in got.collect()}
    assert got.count() == len(kept)
    assert {k: list(kept.values()).count(k) for k in (0, 1, 2, None)} == {0: 4000, 1: 1, 2: 0, None: 118}
    assert {r.key for r in sample_each_group(rows.repartition(13), "kind", "key", 0.2).collect()} == set(kept)
    assert {r.key for r in sample_each_group(rows, "kind", "key", 0.2, seed=7).collect()} != set(kept)
    # Each tenth of the large group gives its share, within four standard deviations.
    tenths = np.bincount([k // 2000 for k, g in kept.items() if g == 0], minlength=10)
    assert abs(tenths - 400).max() <= 4 * np.sqrt(0.16 * 2000)
    assert sample_each_group(rows, "kind", "key", 1.0).count() == rows.count()
    assert sample_each_group(rows, "kind", "key", 0.0).count() == 0
    assert sample_each_group(rows.limit(0), "kind", "key", 0.2).count() == 0
