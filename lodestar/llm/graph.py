"""Groups of linked rows: connected components and all-pairs work on large groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.sources.sinks import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two columns of whole numbers, ``a`` and ``b``. Returns ``node`` and ``component``
    for every node with a link to another one. Works by alternating star contractions:
    every node hands its neighbours the smallest node it knows, until each component is
    a star around its smallest node. All steps are aggregations and joins on nodes; a
    checkpoint after each keeps the plan short and survives lost executors.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Larger neighbours move to the smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Smaller neighbours, and the node itself, move to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = moved.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def split_groups(df: DataFrame, keys: list[str], row: Column, size: int) -> DataFrame:
    """Prepare groups for comparing all their rows with each other in bounded tasks.

    A group of more than ``size`` rows is dealt into tiles of about ``size`` rows by the
    hash of ``row``, and every pair of tiles becomes a group of its own. Adds ``tile``
    (the row's own tile) and ``tiles`` (the pair). In a pair of two different tiles only
    rows of different tiles need comparing; then every pair of rows meets exactly once.
    """
    large = df.groupBy(*keys).count().where(F.col("count") > size)
    large = large.select(*keys, F.ceil(F.col("count") / size).cast("int").alias("_n"))
    dealt = df.join(large, keys, "left").withColumn("_n", F.coalesce("_n", F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64(row), F.col("_n")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    return dealt.withColumn("tiles", F.struct(F.least("tile", "_other").alias("a"), F.greatest("tile", "_other").alias("b"))).drop("_n", "_other")


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links (a[i], b[i]): the smallest node that each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after
