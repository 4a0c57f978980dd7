"""Readers for raw text: numbered lines, headered CSV bound by position, and headerless
lon, lat, value grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.numeric import parse_double


def read_lines(spark: SparkSession, path: str, by_folder: bool = False) -> DataFrame:
    """The lines of text files as ``source_file``, ``line_no`` (from 1) and ``line``.

    ``source_file`` is the file's name, or with ``by_folder`` the value of the folder
    ``source_file=...`` that holds its parts, numbered on in the order of their names. Only a line feed ends a line.
    Spark reads a large file in splits, each in one task and in order, so a line's number is its place in its
    split plus the lines of all splits before it. There is one row per split (128 MB unless set otherwise), so the
    table of these sums is small enough to broadcast at any size.
    """
    raw = spark.read.schema("line string" + ", source_file string" * by_folder).option("lineSep", "\n").text(path)
    source = F.coalesce("source_file", F.lit("")) if by_folder else F.col("_metadata.file_name")
    split = ["source_file", "_file", "_start"]
    lines = raw.select(source.alias("source_file"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                       F.monotonically_increasing_id().alias("_place"), "line")
    splits = lines.groupBy(*split).agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("source_file").orderBy(F.length("_file"), "_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(*split, (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return lines.join(F.broadcast(splits), split).select("source_file", (F.col("_place") + F.col("_shift")).alias("line_no"), "line")


def read_csv(spark: SparkSession, path: str, columns: list[str], header: bool = True,
             null_tokens: tuple[str, ...] = (), numeric: list[str] | None = None) -> DataFrame:
    """A CSV export with its columns named by position (header text is ignored).
    Quoted text may hold commas, doubled quotes and line breaks.

    Every column is read as text; cells equal to a ``null_tokens`` entry (after
    trimming) become NULL, and ``numeric`` columns are converted with ``try_cast``
    semantics (anything not a finite number is NULL)."""
    raw = spark.read.options(header=header, inferSchema=False, multiLine=True, escape='"').csv(path)
    named = raw.toDF(*columns[: len(raw.columns)])
    out = []
    for c in named.columns:
        t = F.col(c)
        if null_tokens:
            t = F.when(F.trim(t).isin(list(null_tokens)), F.lit(None).cast("string")).otherwise(t)
        if numeric and c in numeric:
            t = parse_double(t, tuple(null_tokens))
        out.append(t.alias(c))
    return named.select(*out)


def read_xyz_grid(spark: SparkSession, path: str, value_name: str) -> DataFrame:
    """A headerless ``lon,lat,value`` grid; cells with a missing or non-finite value
    are dropped."""
    raw = spark.read.option("header", False).csv(path)
    g = raw.select(
        parse_double(F.col("_c0"), ()).alias("lon"),
        parse_double(F.col("_c1"), ()).alias("lat"),
        parse_double(F.col("_c2"), ("NaN", "NA")).alias(value_name),
    )
    return g.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col(value_name).isNotNull())
