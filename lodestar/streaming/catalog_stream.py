"""Continuous catalog ingestion with Structured Streaming.

Catalog lines arrive in any order and any split. Each micro-batch adds its lines to the
records still incomplete, appends those that now have all five lines to the ``records``
table, and keeps the others for the next batch. It touches no earlier record. When the
stream has caught up, the event table is brought up to date by event id and published
together with the report of records still incomplete.

Every step may be repeated: a record that is appended twice, or a line that is delivered
again, changes neither table. So a stream that stops at any point and starts again, and
then replays its last batch, neither loses nor doubles an event. Spark keeps the progress
in the stream's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lodestar.plans.catalog import (
    LINES, LINES_PER_RECORD, latest_per_event, merge_records, monthly_seismicity, parse_records, partial_records,
)
from lodestar.sources.sinks import checkpoint_root, current_version, work_path, write_tables

LINE_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)


def process_batch(lines: DataFrame, state_dir: str) -> None:
    """Add one micro-batch of catalog lines to the records under ``state_dir``."""
    spark = lines.sparkSession
    checkpoint_root(spark)
    parts = partial_records(lines)
    version = current_version(spark, f"{state_dir}/incomplete")
    if version:
        parts = parts.unionByName(spark.read.parquet(f"{version}/records").select(*parts.columns))
    records = merge_records(parts).checkpoint()
    complete = F.col("n_lines") == LINES_PER_RECORD
    parse_records(records.filter(complete)).write.parquet(f"{state_dir}/records/batch={uuid.uuid4().hex}")
    # Only now may the lines of complete records go.
    write_tables({"records": records.filter(~complete).select("source_file", "record_no", "first_line_no", *LINES)}, f"{state_dir}/incomplete")


def ingest_catalog_stream(spark: SparkSession, lines_path: str, state_dir: str, max_files_per_trigger: int = 1000) -> dict[str, DataFrame]:
    """Read all lines that arrived at ``lines_path`` since the last call with this ``state_dir``.

    Returns the ``events`` table, one row per event with its latest solution, and
    ``incomplete``, the records that still lack lines. Each micro-batch reads at most
    ``max_files_per_trigger`` files.
    """
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(lines_path)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch, state_dir))
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    version = current_version(spark, f"{state_dir}/incomplete")
    if version is None:  # nothing has arrived yet
        process_batch(spark.createDataFrame([], LINE_SCHEMA), state_dir)
        version = current_version(spark, f"{state_dir}/incomplete")
    records = spark.read.parquet(f"{state_dir}/records").drop("batch")
    # A line that was delivered again after its record was complete is no incomplete record.
    waiting = merge_records(spark.read.parquet(f"{version}/records")).join(records, ["source_file", "record_no"], "left_anti")
    report = waiting.select("source_file", "record_no", "n_lines", "first_line_no")
    return write_tables({"events": latest_per_event(records), "incomplete": report}, f"{state_dir}/tables")


def catalog_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: bring the event table up to date with the catalog lines that arrived since the last run."""
    # As a pattern, the path may be one file or a folder of files.
    return ingest_catalog_stream(spark, f"{base_dir}/catalog_lines.parquet*", work_path(spark, base_dir, "catalog_stream"))["events"]


def seismicity_stream_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: bring the event table up to date and return the monthly figures of its current solutions.

    A revised event leaves its old month and counts in the new one."""
    return monthly_seismicity(catalog_stream_ingest(spark, base_dir))
