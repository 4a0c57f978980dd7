"""Numeric profiles with exact, interpolated quantiles computed without gathering
any group into one task.

``percentile`` in Spark buffers every value of a group in one aggregation buffer,
and a window ordered within a group sorts the whole group in one task. Both break
when one group is a large share of the data. Instead the (group, value) pairs are
sorted globally with a range partitioner (which splits a hot group across many
tasks), numbered inside the JVM and only the few order statistics that the
interpolation needs are picked out by an equi-join on (group, rank)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.sources.sinks import checkpoint_root


def rank_within_groups(long_df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """(group, value, _rank) with ``_rank`` 0-based within the group in ascending value order.

    After a global range-partitioned sort, ``monotonically_increasing_id`` numbers the
    rows of each partition consecutively. A small table of (group, partition) blocks,
    one row per block, gives each block's offset inside its group through a window
    over at most (partitions x groups per partition) rows. The sorted rows are
    checkpointed to the shared folder so the numbering and the offsets see exactly the
    same partitioning, also after an executor is lost."""
    checkpoint_root(long_df.sparkSession)
    ordered = long_df.select(group_col, value_col).orderBy(group_col, value_col)
    tagged = ordered.select(
        group_col,
        value_col,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    blocks = tagged.groupBy(group_col, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_start")
    )
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    return tagged.join(blocks, [group_col, "_pid"]).select(
        group_col, value_col, (F.col("_local") - F.col("_start") + F.col("_before")).alias("_rank")
    )


def describe_long(long_df: DataFrame, group_col: str, value_col: str, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Per group over non-NULL values (a group without any keeps its row, with n 0): n, mean, sample std (NULL if n < 2), min,
    quantiles by linear interpolation at position p * (n - 1), and max.

    Output columns: group, n, mean, std, min, q25, q50, q75, max (names from ``probs``)."""
    vals = long_df.filter(F.col(value_col).isNotNull()).select(group_col, F.col(value_col).cast("double").alias(value_col))
    moments = long_df.select(group_col, F.col(value_col).cast("double").alias(value_col)).groupBy(group_col).agg(
        F.count(value_col).alias("n"),
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("std"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )
    moments = moments.withColumn("std", F.when(F.col("n") >= 2, F.col("std")))
    ranked = rank_within_groups(vals, group_col, value_col)
    # For each group and probability: the two neighbouring order statistics.
    needs = []
    for p in probs:
        pos = F.lit(p) * (F.col("n") - 1)
        needs.append(
            F.struct(
                F.lit(p).alias("p"),
                F.floor(pos).cast("long").alias("lo"),
                F.ceil(pos).cast("long").alias("hi"),
                (pos - F.floor(pos)).alias("frac"),
            )
        )
    want = moments.select(group_col, F.inline(F.array(*needs)))
    ranks = want.select(group_col, F.explode(F.array("lo", "hi")).alias("_rank")).distinct()
    picked = ranked.join(ranks, [group_col, "_rank"])
    lo = picked.select(group_col, F.col("_rank").alias("lo"), F.col(value_col).alias("v_lo"))
    hi = picked.select(group_col, F.col("_rank").alias("hi"), F.col(value_col).alias("v_hi"))
    q = (
        want.join(lo, [group_col, "lo"]).join(hi, [group_col, "hi"])
        .select(group_col, "p", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("q"))
    )
    names = {p: f"q{int(round(p * 100)):02d}" for p in probs}
    pivoted = q.groupBy(group_col).agg(*[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in names.items()])
    return moments.join(pivoted, group_col, "left").select(
        group_col, F.col("n").cast("long").alias("n"), "mean", "std", "min", *names.values(), "max"
    )


def approx_quartiles_long(long_df: DataFrame, group_col: str, value_col: str, relative_error: float = 0.001) -> DataFrame:
    """One-pass approximate quartiles per group (Greenwald-Khanna sketches merged
    across partitions); each result is a value that occurs in the data and its rank
    is within ``relative_error * n`` of the target."""
    accuracy = int(math.ceil(1.0 / relative_error))
    return long_df.filter(F.col(value_col).isNotNull()).groupBy(group_col).agg(
        F.percentile_approx(value_col, [0.25, 0.5, 0.75], accuracy).alias("_q")
    ).select(group_col, F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
