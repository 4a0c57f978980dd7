"""The most similar rows of each row by Bray-Curtis dissimilarity, exact and without comparing all pairs.

The dissimilarity is the city-block distance of two rows over the sum of all their values. So
a box of rows cannot hold anything nearer to a row than the distance to the box over the
largest possible sum. Rows are cut into cells, and a cell's rows into small leaves, by halving
them where they lie widest apart. A row first searches its own cell, then only cells that this
bound leaves open, and within a cell only such leaves. So the work per row hardly grows with the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.sources.sinks import checkpoint_root

#: Distinct rows per cell, about, and the rows per cell from which the cuts are learnt.
CELL, LEARNT = 20_000, 64
#: Most rows of a leaf, and of those that search leaves together.
LEAF, ASKING = 64, 32
#: Dissimilarities are first taken in single precision, which errs by less than this.
ROUGH = 1e-5


def first_rows(df: DataFrame, by: str, order: list[str], n: int, name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col(name) <= n)


def grow(x: np.ndarray, size: int) -> tuple | None:
    """A tree of cuts: a column and a value that some rows are below and some not. Leaves hold at most ``size`` rows, or equal ones."""
    width = np.ptp(x, axis=0) if len(x) > size else np.zeros(1)
    if not width.any():
        return None
    column = int(width.argmax())
    values = x[:, column]
    cut = np.partition(values, len(values) // 2)[len(values) // 2]
    below = values < (cut := float(cut if cut > values.min() else values[values > cut].min()))
    return column, cut, grow(x[below], size), grow(x[~below], size)


def leaves(tree: tuple | None, x: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Which of ``rows`` fall into each leaf of the tree; a leaf may be empty."""
    if tree is None:
        return [rows]
    column, cut, low, high = tree
    below = x[rows, column] < cut
    return leaves(low, x, rows[below]) + leaves(high, x, rows[~below])


def least_apart(x: np.ndarray, low: np.ndarray, high: np.ndarray, total: np.ndarray) -> np.ndarray:
    """A bound that no dissimilarity of a row to the rows in a box is below; ``total`` is the largest sum in each box."""
    gap = np.zeros((len(x), len(low)))
    for k in range(x.shape[1]):
        v = x[:, [k]]
        gap += np.maximum(np.maximum(low[:, k] - v, v - high[:, k]), 0)
    return gap / np.maximum(x.sum(1)[:, None] + total, 1e-300)


def dissimilarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bray-Curtis, one column after the other, in the precision of the rows; infinite where both are zero."""
    apart, step = np.zeros((len(a), len(b)), a.dtype), np.empty((len(a), len(b)), a.dtype)
    for k in range(a.shape[1]):
        np.abs(np.subtract(a[:, [k]], b[:, k], out=step), out=step)
        apart += step
    total = np.add(a.sum(1)[:, None], b.sum(1), out=step)
    return np.divide(apart, total, out=np.full_like(apart, np.inf), where=total > 0)


def nearest_in_cell(x: np.ndarray, reach: np.ndarray, members: np.ndarray, k: int):
    """For parts of the rows ``x``: their places, the members within reach (two lists of places), how far they are, and the new reach.

    A row's reach falls to that of its ``k + 1``-th nearest member, or hardly more; all members within it are found."""
    parts = [p for p in leaves(grow(members, LEAF), members, np.arange(len(members))) if len(p)]
    order, starts = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
    members = members[order]
    low, high = (f.reduceat(members, starts[:-1]) for f in (np.minimum, np.maximum))
    total, leaf = np.maximum.reduceat(members.sum(1), starts[:-1]), np.repeat(np.arange(len(parts)), np.diff(starts))
    sums = np.concatenate([x.sum(1), members.sum(1)])
    plain = sums.max() < 1e30 and sums[sums > 0].min(initial=1) > 1e-30
    rough_x, rough_members = (v.astype(np.float32) if plain else v for v in (x, members))
    for asking in leaves(grow(x, ASKING), x, np.arange(len(x))):
        if not len(asking):
            continue
        rows, within = x[asking], reach[asking]
        bound = least_apart(rows, low, high, total)

        def measured(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.flatnonzero(chosen[leaf])
            return at, dissimilarities(rough_x[asking], rough_members[at])

        near = np.zeros(len(parts), bool)
        if np.isinf(within).any():  # the nearest leaves give a first reach
            near[np.argsort(bound.sum(0), kind="stable")[: 2 + k // LEAF]] = True
        at, apart = measured(near)
        if len(at) > k:
            within = np.minimum(within, np.partition(apart, k, axis=1)[:, k] + ROUGH)
        more, further = measured((bound <= within[:, None] + 1e-12).any(0) & ~near)
        at, apart = np.concatenate([at, more]), np.concatenate([apart, further], axis=1)
        if len(at) > k:
            within = np.minimum(within, np.partition(apart, k, axis=1)[:, k] + ROUGH)
        i, j = np.nonzero(np.isfinite(apart) & (apart <= within[:, None] + ROUGH))
        a, b = rows[i], members[at[j]]
        yield asking[i], order[at[j]], np.abs(a - b).sum(1) / (a.sum(1) + b.sum(1)), within[i]


def nearest_rows(rows: DataFrame, k: int) -> DataFrame:
    """``id``, ``neighbour_rank`` (from 1), ``neighbour_id`` and ``dissimilarity`` of each row's ``k`` nearest others.

    ``rows`` has ``id``, which tells rows apart, and ``features``, as many values of 0 or more in each. Equal
    dissimilarities are ordered by id. Equal rows are searched for once, and stand for one another with their
    ``k + 1`` least ids, as no more can be among the nearest of any row. Two rows of zeros have no dissimilarity,
    nor has a row with a value that is not finite.
    """
    checkpoint_root(rows.sparkSession)
    id_type = dict(rows.dtypes)["id"]
    rows = rows.select("id", "features", F.xxhash64("features").alias("node")).checkpoint()
    points = first_rows(rows, "node", ["id"], k + 1).groupBy("node").agg(F.first("features").alias("features"), F.sort_array(F.collect_list("id")).alias("ids"))
    total = F.aggregate("features", F.lit(0.0), lambda sum_, v: sum_ + v)
    points = points.where(total < float("inf")).checkpoint()
    n_cells = -(-points.count() // CELL)
    learnt = points.orderBy("node").limit(n_cells * LEARNT).select("features").toPandas()["features"]
    tree = grow(np.stack(learnt), LEARNT) if n_cells > 1 else None

    def settle(batches):
        for batch in batches:
            if len(batch):
                cell = np.empty(len(batch), np.int32)
                for number, at in enumerate(leaves(tree, np.stack(batch["features"]), np.arange(len(batch)))):
                    cell[at] = number
                yield batch.assign(cell=cell)

    points = points.mapInPandas(settle, f"node long, features array<double>, ids array<{id_type}>, cell int").checkpoint()

    def search(asking, members):
        found = []
        if len(asking) and len(members):
            ids, node = members["ids"].to_numpy(), asking["node"].to_numpy()
            size = np.fromiter(map(len, ids), int, len(ids))
            flat, start = np.concatenate(ids), np.cumsum(size) - size
            for i, j, apart, reach in nearest_in_cell(np.stack(asking["features"]), asking["reach"].to_numpy(), np.stack(members["features"]), k):
                copies = size[j]
                each = np.repeat(np.arange(len(j)), copies)
                place = np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies) + start[j][each]
                found.append(pd.DataFrame({"node": node[i][each], "neighbour_id": flat[place], "dissimilarity": apart[each], "reach": reach[each]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["node", "neighbour_id", "dissimilarity", "reach"])

    searched = f"node long, neighbour_id {id_type}, dissimilarity double, reach double"
    own = points.groupBy("cell").applyInPandas(lambda cell: search(cell.assign(reach=np.inf), cell), searched).checkpoint()
    found = own
    if n_cells > 1:
        corners = points.select("cell", total.alias("total"), F.posexplode("features").alias("column", "value")).groupBy("cell", "column")
        corners = corners.agg(F.min("value").alias("low"), F.max("value").alias("high"), F.max("total").alias("total")).toPandas()  # a few rows per cell
        low, high, top = (corners.pivot(index="cell", columns="column", values=c) for c in ("low", "high", "total"))
        cells, low, high, top = low.index.to_numpy(), low.to_numpy(), high.to_numpy(), top.to_numpy()[:, 0]

        def open_cells(batches):
            for part in (batch.iloc[at: at + 1000] for batch in batches for at in range(0, len(batch), 1000)):
                near = least_apart(np.stack(part["features"]), low, high, top) <= part["reach"].to_numpy()[:, None] + 1e-12
                i, j = np.nonzero(near & (part["cell"].to_numpy()[:, None] != cells))
                yield part.iloc[i][["node", "features", "reach"]].assign(cell=cells[j])

        reach = own.groupBy("node").agg(F.min("reach").alias("reach"))
        asking = points.select("node", "features", "cell").join(reach, "node", "left").na.fill(float("inf"), ["reach"])
        asking = asking.mapInPandas(open_cells, "node long, features array<double>, reach double, cell int").groupBy("cell")
        found = own.unionByName(asking.cogroup(points.select("cell", "features", "ids").groupBy("cell")).applyInPandas(search, searched))
    found = first_rows(found.drop("reach"), "node", ["dissimilarity", "neighbour_id"], k + 1, "_rank")
    pairs = rows.select("id", "node").join(found, "node").where("id != neighbour_id")
    return first_rows(pairs, "id", ["dissimilarity", "neighbour_id"], k, "neighbour_rank").select("id", "neighbour_rank", "neighbour_id", "dissimilarity")
