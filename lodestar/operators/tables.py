"""Small table operators used by dashboard views and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_group_stats(df: DataFrame, by: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Every row with aggregates of its own group (a window partitioned by ``by``,
    so no join back to an aggregated copy)."""
    w = Window.partitionBy(*by)
    return df.select("*", *[agg.over(w).alias(name) for name, agg in aggs.items()])


def agreed(c: Column, mixed: str = "*") -> Column:
    """Aggregate: the value when all non-NULL values agree, ``mixed`` when they differ, NULL when there is none."""
    return F.when(F.min(c) == F.max(c), F.min(c)).when(F.min(c).isNotNull(), F.lit(mixed))


def single_value(df: DataFrame, by: list[str], col: str, mixed: str = "*") -> DataFrame:
    """The agreed value of ``col``, as text, per group."""
    return df.groupBy(*by).agg(agreed(F.col(col).cast("string"), mixed).alias(col))


def cumulative_share(df: DataFrame, by: list[str], order: str, value: str) -> DataFrame:
    """Each row's share of its group total and the running sum of shares in ``order``."""
    whole = Window.partitionBy(*by)
    running = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.try_divide(F.col(value), F.sum(value).over(whole))
    return df.withColumn("share", share).withColumn("cum_share", F.sum("share").over(running))


def list_position(c: Column, order: list[str]) -> Column:
    """The place of a value in ``order``, from 1; one more than its length for other values."""
    position = F.array_position(F.array(*[F.lit(v) for v in order]), c)
    return F.when(position > 0, position).otherwise(F.lit(len(order) + 1)).cast("int")


def sort_by_list(df: DataFrame, col: str, order: list[str], position: str = "sort_position") -> DataFrame:
    """Rows ordered by the position of ``col`` in ``order``; unlisted values last.
    The position is returned as a column so the order survives later steps."""
    return df.withColumn(position, list_position(F.col(col), order)).orderBy(position, col)
