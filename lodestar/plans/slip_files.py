"""The slip study from raw files on disk: load them as tables, run the study and account for every catalog file."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans.catalog import LINES_PER_RECORD, latest_events, merge_records, partial_records, thrust_of
from lodestar.plans.slip import partitioned_slip_events
from lodestar.sources.files import read_csv, read_lines, read_xyz_grid
from lodestar.sources.sinks import checkpoint_root, work_path
from lodestar.sources.tables import read_table, table_path

PLATE_COLUMNS = ["no", "lat", "long", "vel", "azimuth", "n_vel", "e_vel", "reference_plate"]


def load_study_files(spark: SparkSession, folder: str, tables: str) -> str:
    """Write the files in ``folder`` as the tables that the study reads, into the new folder ``tables``.

    ``catalog`` has a folder ``source_file=...`` with the text of each catalog file,
    ``slab_depth`` and ``slab_strike`` are grids without header, and ``plate_motion`` is a CSV
    export. An empty catalog line counts as missing.
    """
    plates = read_csv(spark, f"{folder}/plate_motion", PLATE_COLUMNS, numeric=PLATE_COLUMNS[:-1])
    loaded = {
        "catalog_lines": read_lines(spark, f"{folder}/catalog", by_folder=True).withColumn("line", F.nullif("line", F.lit(""))),
        "slab_depth": read_xyz_grid(spark, f"{folder}/slab_depth", "depth"),
        "slab_strike": read_xyz_grid(spark, f"{folder}/slab_strike", "strike"),
        "plate_motion": plates.withColumn("no", F.col("no").cast("int")),
    }
    for name, table in loaded.items():
        table.write.parquet(table_path(tables, name))
    return tables


def catalog_file_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog file: complete and incomplete records, and how many current, thrust and partitioned events come from it.

    The catalog is read and merged once: its records and current events serve all later steps."""
    checkpoint_root(spark)
    whole = F.col("n_lines") == LINES_PER_RECORD
    merged = merge_records(partial_records(read_table(spark, base_dir, "catalog_lines")))
    merged = merged.drop("l3", "l4").checkpoint()  # they count as lines, but no field is read from them
    records = merged.groupBy("source_file").agg(F.count_if(whole).alias("n_records"), F.count_if(~whole).alias("n_incomplete"))
    latest = latest_events(spark, base_dir, merged).checkpoint()
    thrust = thrust_of(latest).select("event_id", F.lit(1).alias("thrust"))
    partitioned = partitioned_slip_events(spark, base_dir, latest).select("event_id", F.lit(1).alias("partitioned")).distinct()
    events = latest.select("source_file", "event_id").join(thrust, "event_id", "left").join(partitioned, "event_id", "left")
    events = events.groupBy("source_file").agg(F.count("*").alias("n_current"), F.count("thrust").alias("n_thrust"), F.count("partitioned").alias("n_partitioned"))
    return records.join(events, "source_file", "left").na.fill(0).select(*records.columns, *events.columns[1:])


def study_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw files in ``folder``, run the slip study on them and account for every catalog file."""
    return catalog_file_account(spark, load_study_files(spark, folder, work_path(spark, folder, "study", uuid.uuid4().hex)))
