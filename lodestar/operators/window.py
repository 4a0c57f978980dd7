"""Window operators over annual panels: period change and directional ranks.

Both partition by the entity/series key, so each window holds one short series or
one (series, year) cross-section; neither uses an unpartitioned window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.numeric import round_half_away, safe_ratio


def period_change(
    df: DataFrame,
    by: list[str],
    period: str,
    value: str,
    digits: int | None = 4,
    consecutive_only: bool = True,
) -> DataFrame:
    """Adds ``prev``, ``yoy_change = value - prev`` and ``yoy_pct_change =
    (value - prev) / prev`` (a fraction; NULL for a zero or NULL ``prev``).

    ``prev`` is the value of the preceding row of the same ``by`` group ordered by
    ``period``; with ``consecutive_only`` it must be exactly one period earlier.
    Results are rounded half away from zero to ``digits`` places when given."""
    w = Window.partitionBy(*by).orderBy(period)
    prev_val = F.lag(value).over(w)
    if consecutive_only:
        prev_val = F.when(F.lag(period).over(w) == F.col(period) - 1, prev_val)
    out = df.withColumn("prev", prev_val)
    change = F.col(value) - F.col("prev")
    pct = safe_ratio(change, F.col("prev"))
    if digits is not None:
        change, pct = round_half_away(change, digits), round_half_away(pct, digits)
    return out.withColumn("yoy_change", change).withColumn("yoy_pct_change", pct)


def best_first(value: str, series_col: str, higher_is_better: list[str]) -> list[Column]:
    """Sort keys that put the best value first: the highest for the listed series, the
    lowest for all others. NULL values come last."""
    higher = F.coalesce(F.col(series_col).isin(higher_is_better), F.lit(False))
    return [F.when(higher, F.col(value)).desc_nulls_last(), F.when(~higher, F.col(value)).asc_nulls_last()]


def directional_rank(
    df: DataFrame,
    by: list[str],
    value: str,
    series_col: str,
    higher_is_better: list[str],
    rank_name: str = "country_rank",
) -> DataFrame:
    """Dense rank within ``by`` (1 is best). For series listed in
    ``higher_is_better`` the highest value ranks first; for every other series the
    lowest. NULL values are removed first."""
    w = Window.partitionBy(*by).orderBy(*best_first(value, series_col, higher_is_better))
    return df.filter(F.col(value).isNotNull()).withColumn(rank_name, F.dense_rank().over(w).cast("int"))
