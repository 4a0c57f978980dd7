"""Near-duplicate embeddings by counting collisions in one-dimensional projections."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.graph import connected_components, local_roots, split_groups
from lodestar.sources import read_table
from lodestar.sources.sinks import checkpoint_root

LEAST_COSINE = 0.9
SEED = 31
#: Projections in which collisions are counted, and the window's half width in standard
#: deviations of the difference that a pair at the least cosine has.
PROJECTIONS, WINDOW = 16, 1.5
#: Share of pairs at the least cosine that the count must let through.
RECALL = 0.99
#: Vectors whose projections set the bounds of the slabs, at most; a random sample.
SAMPLE = 20_000
#: Vectors that one task compares with each other, about.
GROUP = 4096


def least_count(projections: int = PROJECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest number of collisions that pairs at the least cosine reach often enough."""
    p, total = math.erf(window / math.sqrt(2)), 0.0
    for count in range(projections, -1, -1):
        total += math.comb(projections, count) * p**count * (1 - p) ** (projections - count)
        if total >= recall:
            return count
    return 0


class Slabs:
    """Cuts the line of every projection into three slabs that overlap.

    ``tables`` times, each vector gets a cell from ``depth`` projections of their own. A
    vector also enters the next slab if it lies within ``margin`` below the bound, so
    pairs within the margin always share a slab, and nearly all similar pairs share a cell
    in at least one table.
    """

    def __init__(self, sample: np.ndarray, n: int, least_cosine: float):
        dims = sample.shape[1]
        self.margin = math.sqrt((2 - 2 * least_cosine) / dims)
        self.depth = max(1, math.ceil(math.log(max(1, n / GROUP)) / math.log(1 / 0.44)))
        self.tables = max(1, math.ceil(math.log(0.01) / math.log(1 - 0.94**self.depth)))
        axes = np.random.default_rng(SEED).normal(size=(dims, max(PROJECTIONS, self.depth * self.tables)))
        self.axes = axes * (math.sqrt(dims) / np.linalg.norm(axes, axis=0)) / math.sqrt(dims)
        self.bounds = np.quantile(sample @ self.axes, [1 / 3, 2 / 3], axis=0)

    def homes(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slab of each projected value, and whether it enters the next slab as a guest."""
        home = (lines > self.bounds[0]).astype(np.int8) + (lines > self.bounds[1])
        upper = np.where(home == 0, self.bounds[0], self.bounds[1])
        return home, (home < 2) & (upper - lines <= self.margin)

    def cells(self, table: int, home: np.ndarray, guest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and cells of all entries of one table."""
        rows, cells = np.arange(len(home)), np.zeros(len(home), np.int64)
        for j in range(table * self.depth, (table + 1) * self.depth):
            more = guest[rows, j]
            cells = np.concatenate([3 * cells + home[rows, j], (3 * cells + home[rows, j] + 1)[more]])
            rows = np.concatenate([rows, rows[more]])
        return rows, cells

    def met_before(self, table: int, cell: int, a, b) -> np.ndarray:
        """Whether pairs that share this cell are counted in another one.

        A pair counts in the first table in which it shares a cell, and there in the first
        such cell: that is the one in which, for every projection, one of the two is at home.
        ``a`` and ``b`` are pairs of arrays as ``homes`` gives them, a row for each pair.
        """
        (home, guest), (home2, guest2) = a, b
        together = (home == home2) | ((home + 1 == home2) & guest) | ((home2 + 1 == home) & guest2)
        before = np.zeros(len(home), bool)
        for t in range(table):
            before |= together[:, t * self.depth: (t + 1) * self.depth].all(1)
        for j in range((table + 1) * self.depth - 1, table * self.depth - 1, -1):
            cell, slab = divmod(cell, 3)
            before |= (home[:, j] != slab) & (home2[:, j] != slab)
        return before


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def similar_pairs(unit: np.ndarray, lines: np.ndarray, tile: np.ndarray, least_cosine: float, window: float):
    """Row pairs (i, j) with enough collisions and a cosine of ``least_cosine`` or more, block by block."""
    enough, width = least_count(), 64
    steps = np.round(lines[:, :PROJECTIONS] / window * width).astype(np.int32).T.copy()
    one_tile = (tile == tile[0]).all()
    for at in range(0, len(unit), 256):
        block = slice(at, at + 256)
        count = np.zeros((len(unit[block]), len(unit) - at), np.uint8)
        for line in steps:
            count += (line[block, None] - (line[None, at:] - width)).view(np.uint32) <= 2 * width
        i, j = np.nonzero(count >= enough)
        i, j = i + at, j + at
        chosen = (i < j) & (one_tile | (tile[i] != tile[j]))
        i, j = i[chosen], j[chosen]
        for part in range(0, len(i), 100_000):
            a, b = i[part: part + 100_000], j[part: part + 100_000]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= least_cosine
            yield a[near], b[near]


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links and groups of vectors whose cosine is ``least_cosine`` or more.

    ``vectors`` has ``vec_id`` and ``embedding``. Every vector is projected on many random
    lines. Two vectors collide on a line if one lies in the window around the other; only
    pairs with enough collisions are compared in full, in double precision. The count is
    set so that 99% of pairs right at the least cosine pass, and closer pairs more often.
    To avoid comparing all pairs, each line is cut by the sorted order of its values into
    overlapping slabs, and only vectors that share a slab on several lines meet.

    Equal vectors are compared once, and large cells are split over tasks; tasks return
    counts and one link per vector, not pairs. Returns ``vec_id``, ``n_links`` (other
    vectors linked to it), ``component_id`` (the smallest id it can reach) and ``kept``
    (whether that is its own). Vectors that are null, zero or have null or non-finite
    components link with nothing, nor do vectors of different lengths with each other.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    distinct = vectors.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    linked = None
    for dims, n in sorted(distinct.groupBy(F.size("embedding")).count().collect()):
        found = _links(distinct.where(F.size("embedding") == dims), n, least_cosine)
        linked = found if linked is None else linked.union(found)
    if linked is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    linked = linked.checkpoint()
    components = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.join(counts, "node", "left").join(components, "node", "left").select(
        F.col("embedding").alias("_same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    result = vectors.join(nodes, F.col("embedding") == F.col("_same"), "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _links(distinct: DataFrame, n: int, least_cosine: float) -> DataFrame:
    """``node``, ``links`` (vectors linked to it in one cell) and ``root`` (one of them, or itself)."""
    sample = distinct.select("embedding").orderBy(F.xxhash64("node")).limit(SAMPLE).toArrow()
    slabs = Slabs(_unit(sample["embedding"]), n, least_cosine)

    def enter(batches):
        for batch in batches:
            home, guest = slabs.homes(_unit(batch.column("embedding")) @ slabs.axes)
            for table in range(slabs.tables):
                rows, cells = slabs.cells(table, home, guest)
                entry = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), table, np.int32)), pa.array(cells), *entry.columns], ["part", "cell", *entry.schema.names])

    def compare(key, rows):
        unit, copies, node = _unit(rows["embedding"]), rows["copies"].to_numpy(), rows["node"].to_numpy()
        lines = unit @ slabs.axes
        home, guest = slabs.homes(lines)
        links, left, right = np.zeros(len(unit), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for a, b in similar_pairs(unit, lines, rows["tile"].to_numpy(), least_cosine, WINDOW * slabs.margin):
            new = ~slabs.met_before(key[0].as_py(), key[1].as_py(), (home[a], guest[a]), (home[b], guest[b]))
            a, b = a[new], b[new]
            links += np.bincount(a, copies[b], len(unit)).astype(np.int64) + np.bincount(b, copies[a], len(unit)).astype(np.int64)
            left.append(a)
            right.append(b)
        roots = local_roots(len(unit), np.concatenate(left), np.concatenate(right))
        some = np.flatnonzero(links)
        return pa.table({"node": node[some], "links": links[some], "root": node[roots[some]]})

    entries = distinct.select("node", "copies", "embedding").mapInArrow(enter, "part int, cell long, node long, copies long, embedding " + dict(distinct.dtypes)["embedding"])
    entries = split_groups(entries, ["part", "cell"], F.col("node"), 2 * GROUP)
    return entries.groupBy("part", "cell", "tiles").applyInArrow(compare, "node long, links long, root long")


def embedding_links(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return link_vectors(read_table(spark, tables, "embeddings"))
