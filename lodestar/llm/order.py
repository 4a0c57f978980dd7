"""Running totals and ranks over a sorted distributed table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.sources.sinks import checkpoint_root


def running_total(df: DataFrame, order: list[Column | str], amount: Column, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows that sort before the row.

    The rows are checkpointed, as a range sort looks at its input twice, then sorted and
    checkpointed again, which fixes what each partition holds. One number per partition (its total) goes through the driver; the totals of
    the partitions before it are each partition's start. ``order`` should end in a
    unique column, so that equal keys can be split between partitions. The result keeps
    the sorted layout. An empty table gives an empty result.
    """
    checkpoint_root(df.sparkSession)
    rows = df.withColumn(name, amount.cast("long")).checkpoint()
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    totals = dict(rows.groupBy(F.spark_partition_id()).agg(F.sum(name)).collect())
    starts, total = {}, 0
    for part in sorted(totals):
        starts[part] = total
        total += totals[part] or 0
    schema = T.StructType([f if f.name != name else T.StructField(name, T.LongType()) for f in rows.schema])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = starts.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            at = batch.schema.get_field_index(name)
            amounts = batch.column(at).fill_null(0).to_numpy(zero_copy_only=False)
            sums = done + np.cumsum(amounts)
            yield batch.set_column(at, name, pa.array(sums - amounts, pa.int64()))
            done = int(sums[-1]) if len(sums) else done

    return rows.mapInArrow(number, schema)


def rank_in_group(df: DataFrame, group: str, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``: how many rows of the same ``group`` sort before the row.

    ``group`` is a column without nulls. Rows are range-sorted by group and ``order``, so a large group is
    spread over many partitions. The driver sees the first and last group of
    each partition and how many rows the last one has there. An empty table gives an empty result.
    """
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint().withColumn(name, F.monotonically_increasing_id())  # splits rows that are equal in all else
    rows = rows.repartitionByRange(group, *order, name).sortWithinPartitions(group, *order, name).checkpoint()
    sizes = rows.groupBy(F.spark_partition_id().alias("part"), F.col(group).alias("group")).agg(F.count("*").alias("n"))
    ends = sizes.groupBy("part").agg(F.min("group").alias("first"), F.max(F.struct("group", "n")).alias("last"))
    starts, group_before, n = {}, None, 0
    for part, first, last in sorted(ends.collect()):
        starts[part] = n if first == group_before else 0
        group_before, n = last.group, last.n + (starts[part] if first == last.group else 0)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, starts.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(group)
            new = np.concatenate([[now is not None and keys[0] != now], pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)])
            places = np.arange(len(keys))
            since = np.maximum.accumulate(np.where(new, places, -done))
            now, done = keys[-1], int(len(keys) - since[-1])
            yield batch.set_column(batch.schema.get_field_index(name), name, pa.array(places - since, pa.int64()))

    return rows.mapInArrow(number, rows.schema)
