"""Reshaping and integrity operators: melt, duplicate handling with quarantine,
null profiles and star-schema splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Split:
    """Rows that passed a check and the rows set aside for inspection."""

    kept: DataFrame
    quarantined: DataFrame


def melt(df: DataFrame, ids: list[str], values: dict[str, object], var_name: str, value_name: str) -> DataFrame:
    """Wide to long, keeping NULL values.

    ``values`` maps each output label of ``var_name`` to a Column (or column name)
    holding the value. Implemented as one ``inline`` of an array of structs, which
    Catalyst plans as a single Generate inside the scan's stage (no shuffle).
    """
    items = [
        F.struct(F.lit(label).alias(var_name), (F.col(v) if isinstance(v, str) else v).alias(value_name))
        for label, v in values.items()
    ]
    return df.select(*ids, F.inline(F.array(*items)))


def null_safe_join_cond(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def unique_by_key(df: DataFrame, keys: list[str]) -> Split:
    """Exact repeats count once; keys that still carry several different rows are
    quarantined with all their versions.

    Plan: ``dropDuplicates`` (partial aggregation on the map side, so a hot repeated
    row is combined before the shuffle), then one ``groupBy(keys)`` that keeps a
    count and ``any_value`` of the row. The kept rows come straight out of that
    aggregate, with no join back; only the (small) quarantine needs a semi-join.
    NULL keys form their own group.
    """
    rest = [c for c in df.columns if c not in keys]
    distinct = df.dropDuplicates()
    per_key = distinct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n_versions"),
        F.any_value(F.struct(*rest)).alias("_row"),
    )
    kept = per_key.filter(F.col("_n_versions") == 1).select(*keys, "_row.*").select(*df.columns)
    bad = per_key.filter(F.col("_n_versions") > 1).select(*keys)
    quarantined = distinct.join(bad, null_safe_join_cond(distinct, bad, keys), "left_semi")
    return Split(kept, quarantined)


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur on two or more rows: number of rows and of distinct row versions.

    Two aggregation passes, both with map-side partial aggregation: distinct rows
    with their multiplicity, then per key the sum of multiplicities and the number of
    versions. This avoids ``count(distinct struct)`` on the raw rows.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_mult"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("_mult").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_versions"))
        .filter(F.col("n_rows") >= 2)
    )


def null_counts(df: DataFrame, is_missing) -> DataFrame:
    """Missing cells per column: one aggregate pass, then a small unpivot.

    ``is_missing`` maps a column name to a boolean Column."""
    aggs = [F.count(F.lit(1)).alias("_n_rows")]
    aggs += [F.count_if(is_missing(c)).alias(f"_m_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m_{i}").alias("n_missing")) for i, c in enumerate(df.columns)]
    return one.select(F.col("_n_rows").cast("long").alias("n_rows"), F.inline(F.array(*rows))).select(
        "column_name", "n_rows", F.col("n_missing").cast("long").alias("n_missing")
    )


def split_star(df: DataFrame, dims: dict[str, list[str]]) -> dict[str, DataFrame]:
    """Dimension tables of distinct (code, attributes); when one code carries several
    attribute values the least value (code-point order) is kept, so the code is a key.
    A NULL code is a member of its own. ``dims`` maps a key column to its attribute
    columns."""
    out = {}
    for key, attrs in dims.items():
        out[key] = df.groupBy(key).agg(*[F.min(a).alias(a) for a in attrs])
    return out


def reconcile_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """One row: distinct fact keys, dimension rows, and dimension keys used by the fact.
    Keys match null-safely, so a NULL code counts as one member."""
    fact_keys = fact.select(key).distinct()
    used = dim.join(fact_keys, null_safe_join_cond(dim, fact_keys, [key]), "left_semi")
    # The three counts are stacked with a label and folded into one row by a global
    # aggregate, so no join between single-row tables is needed.
    stacked = (
        fact_keys.select(F.lit("n_fact").alias("_what"))
        .unionByName(dim.select(F.lit("n_dim").alias("_what")))
        .unionByName(used.select(F.lit("n_used").alias("_what")))
    )
    return stacked.agg(
        *[F.count_if(F.col("_what") == w).cast("long").alias(w) for w in ("n_fact", "n_dim", "n_used")]
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the result has one copy of each key."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
