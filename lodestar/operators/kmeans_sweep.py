"""k-means for many numbers of clusters from one summary of the points.

The plane is cut into cells by quantiles, which are narrow where points are dense, and by
even steps, which are narrow where they are rare. Each cell is summed up by its mean and its
number of points. Every k is fitted to these weighted means; one last pass over the points
gives the exact sizes and errors of all fits. So the points are read three times, whatever
the number of fits and of their steps, and the summary's size has a fixed bound.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.kmeans import nearest

#: Quantiles, and even steps, that cut each axis: at most (2 * CUTS) ** 2 cells in the plane.
CUTS = 64
#: Fits for each k from different seeds, of which the best is taken.
STARTS = 5


def summarise(points: DataFrame, cols: tuple[str, str] | list[str], cuts: int = CUTS) -> np.ndarray:
    """Mean and weight of each cell of the plane that holds points, one row each."""
    marks = [i / cuts for i in range(cuts + 1)]
    spans = points.agg(*[F.percentile_approx(c, marks, 20 * cuts).alias(c) for c in cols]).first()
    if spans[0] is None:
        return np.empty((0, len(cols) + 1))
    splits = []
    for quantiles in spans:
        inner = np.unique(np.concatenate([quantiles, np.linspace(quantiles[0], quantiles[-1], cuts + 1)]))[1:-1]
        splits.append([-np.inf, *inner.tolist(), np.inf] if len(inner) else [-np.inf, quantiles[0], np.inf])
    cells = [f"_cell{i}" for i in range(len(cols))]
    placed = Bucketizer(splitsArray=splits, inputCols=list(cols), outputCols=cells).transform(points)
    rows = placed.groupBy(*cells).agg(*[F.avg(c).alias(c) for c in cols], F.count("*").alias("n")).orderBy(*cells)
    return np.array([tuple(r)[len(cols):] for r in rows.collect()], float)


def fit_weighted(cells: np.ndarray, k: int, seed: int, starts: int = STARTS) -> np.ndarray:
    """Centres of the best of several converged fits to weighted points; fewer than ``k`` if fewer points differ."""
    at, weight, rng = cells[:, :-1], cells[:, -1], np.random.default_rng([seed, k])
    best, least = at[:0], np.inf
    for _ in range(starts if len(at) else 0):
        centres = at[[rng.choice(len(at), p=weight / weight.sum())]]
        apart = weight * ((at - centres[0]) ** 2).sum(1)
        while len(centres) < k and apart.sum() > 0:
            centres = np.vstack([centres, at[rng.choice(len(at), p=apart / apart.sum())]])
            apart = np.minimum(apart, weight * ((at - centres[-1]) ** 2).sum(1))
        own = None
        while True:
            squares = ((at[:, None] - centres[None]) ** 2).sum(2)
            before, own = own, squares.argmin(1)
            if before is not None and np.array_equal(before, own):
                break
            mass = np.bincount(own, weight, len(centres))
            sums = np.stack([np.bincount(own, weight * x, len(centres)) for x in at.T], 1)
            centres = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1)[:, None], centres)
        error = float(weight @ squares.min(1))
        if error < least:
            best, least = centres, error
    return best


def sweep_kmeans(points: DataFrame, cols: list[str], ks: list[int], seed: int = 42) -> DataFrame:
    """One row per number of clusters ``k`` and ``cluster``: its size ``n`` and sum of squared errors ``sse``.

    Points with a NULL coordinate take no part; without points there are no rows."""
    points = points.select(*cols).dropna()
    cells = summarise(points, cols)
    if not len(cells):
        return points.sparkSession.createDataFrame([], "k int, cluster int, n long, sse double")
    fits = [F.struct(F.lit(k).alias("k"), nearest(cols, fit_weighted(cells, k, seed).tolist()).alias("own")) for k in ks]
    return points.select(F.inline(F.array(*fits))).groupBy("k", F.col("own.i").cast("int").alias("cluster")).agg(
        F.count("*").alias("n"), F.sum("own.d").alias("sse"))
