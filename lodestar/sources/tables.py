"""Table loading by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``base_dir`` (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``.

    The scan is lazy: later ``select`` and ``filter`` calls are pushed into the
    Parquet reader by Catalyst, so only the needed columns and row groups are read.
    """
    return spark.read.parquet(table_path(base_dir, name))
