"""Samples of an exact share of every group, the same rows under any partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges into which a group's hashes are counted. Only one of them per group is ever sorted.
HASH_RANGES = 1 << 16


def sample_each_group(df: DataFrame, by: str, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """``round(fraction * n)`` rows of every group of n rows: those whose hashed ``key`` is least.

    ``key`` tells the rows apart; the hash depends on it and on ``seed`` alone, so every row
    is equally likely and reruns agree. A group's rows are never brought together: their
    hashes are counted by range, whole ranges are taken or left, and only the range that
    holds the last sampled row is ranked. A null group is a group of its own.
    """
    hashed = df.withColumn("_hash", F.xxhash64(F.col(key), F.lit(seed)))
    hashed = hashed.withColumn("_range", F.pmod(F.col("_hash"), F.lit(HASH_RANGES)))
    counts = hashed.groupBy(F.col(by).alias("_by"), F.col("_range").alias("_cut")).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("_by")
    counts = counts.select(
        "_by", "_cut", "_n", F.sum("_n").over(group.orderBy("_cut")).alias("_upto"),
        F.round(F.sum("_n").over(group) * F.lit(float(fraction))).cast("long").alias("_wanted"),
    )
    cuts = counts.filter((F.col("_upto") >= F.col("_wanted")) & (F.col("_upto") - F.col("_n") < F.col("_wanted")))
    cuts = cuts.select("_by", "_cut", (F.col("_wanted") - F.col("_upto") + F.col("_n")).alias("_rest"))
    near = hashed.join(cuts, hashed[by].eqNullSafe(cuts["_by"]) & (hashed["_range"] <= cuts["_cut"]))
    whole = near.filter(F.col("_range") < F.col("_cut"))
    last = near.filter(F.col("_range") == F.col("_cut")).withColumn(
        "_place", F.row_number().over(Window.partitionBy("_by").orderBy("_hash", key)))
    return whole.select(df.columns).unionByName(last.filter(F.col("_place") <= F.col("_rest")).select(df.columns))
