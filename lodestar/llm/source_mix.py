"""Mix sources to target weights along a curriculum that changes over training time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.order import running_total
from lodestar.llm.text import pieces, row_key, texts_of
from lodestar.sources import read_table
from lodestar.sources.sinks import checkpoint_root

#: Weight at the start and at the end of training, for the sources in turn; it moves in a
#: straight line between them, so a source's share of the whole is the mean of the two.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
#: No source is repeated more often than this.
MOST_REPEATS = 3
SEED = 17


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the text (null text: 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = texts_of(batch.column("text"))
            _, _, owner = texts.words()
            sizes = pa.array(np.bincount(owner, minlength=len(texts)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), sizes], ["doc_id", "source", "size"])

    return docs.select("doc_id", "source", "text").mapInArrow(count, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame, schedule=SCHEDULE, most=MOST_REPEATS) -> DataFrame:
    """One row per source: ``source``, ``source_size``, its schedule and its ``target``.

    The targets share the size of all documents by the schedules' mean weights, taken in
    turn by the sources in code point order (null last). A target above ``most`` times
    its source's size stops there and the excess goes to the others by weight: all
    targets are ``min(most * size, level * weight)`` with one common level, found by
    running sums over the sources in the order in which they reach their limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    starts, ends = (F.array(*[F.lit(float(w[i])) for w in schedule]) for i in (0, 1))
    sources = sources.withColumn("_turn", turn % len(schedule))
    sources = sources.withColumn("first_weight", starts[F.col("_turn")]).withColumn("last_weight", ends[F.col("_turn")])
    sources = sources.withColumn("_w", (F.col("first_weight") + F.col("last_weight")) / 2).withColumn("_limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight = F.sum("_w").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / weight
    # Passing a source that is full raises the level, passing any other lowers it.
    sources = sources.withColumn("_each", level).withColumn("_level", F.max("_each").over(everything))
    target = F.least(F.col("_limit").cast("double"), F.col("_level") * F.col("_w"))
    return sources.select("source", "source_size", "first_weight", "last_weight", target.alias("target"))


def mix_sources(docs: DataFrame, schedule=SCHEDULE, most: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """How often and when in training each document is read.

    Each source's documents queue in a random but repeatable order, those that make up
    over 1% of the source first, and start again when the queue ends, until the words taken come to the source's target (to within half a
    document). The word at amount ``c`` of a source is due when the integral of the
    source's weight schedule has reached ``c``; solving for the time gives each reading a
    position in [0, 1). Returns one row per document, range-sorted by first position:
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` (words,
    repeats counted) and ``positions`` (one per reading, empty if the document is not
    taken). A null text has size 0; documents without a source form a source of their
    own; an empty table gives an empty result. Rows with the same id queue side by side.
    """
    checkpoint_root(docs.sparkSession)
    sizes = word_counts(docs).checkpoint()
    sources = source_targets(sizes, schedule, most).withColumnRenamed("source", "_source").checkpoint()
    sizes = sizes.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    small = 100 * F.col("size") <= F.col("source_size")
    queue = running_total(sizes, ["source", small, F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size"], F.col("size"))
    starts = queue.groupBy(F.col("source").alias("_source")).agg(F.min("before").alias("_start"))
    placed = queue.join(starts, F.col("source").eqNullSafe(F.col("_source")))
    middle = F.col("before") - F.col("_start") + F.col("size") / 2
    repeats = F.ceil((F.col("target") - middle) / F.col("source_size"))
    repeats = F.when(F.col("size") > 0, F.greatest(repeats, F.lit(0))).otherwise(0).cast("int")
    placed = placed.withColumn("_middle", middle).withColumn("_repeats", repeats)

    def due(turn):
        """The time t at which a*t + (b - a)*t*t/2 reaches the share u of its value at 1."""
        a, b = F.col("first_weight"), F.col("last_weight")
        wanted = (F.col("_middle") + turn * F.col("source_size")) / F.col("target") * (a + b) / 2
        return 2 * wanted / (a + F.sqrt(a * a + 2 * (b - a) * wanted))

    turns = F.when(F.col("_repeats") > 0, F.sequence(F.lit(0), F.col("_repeats") - 1)).otherwise(F.array().cast("array<int>"))
    mixed = placed.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("_repeats") * F.col("size")).alias("taken"), F.transform(turns, due).alias("positions"),
    )
    return mixed.repartitionByRange(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id").sortWithinPartitions(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents in the order in which training reads them; one read n times has n rows.

    Rows that share an id are read equally often; one without an id is told by its text and source.
    The columns are those of ``docs``.
    """
    ids = F.coalesce("doc_id", row_key("text", "source")).alias("doc_id")
    readings = mix_sources(docs.select(ids, "source", "text")).groupBy("doc_id").agg(F.max("positions").alias("positions"))
    rows = docs.select(ids, F.struct(*docs.columns).alias("row")).join(readings, "doc_id")
    rows = rows.select("doc_id", "row", F.explode("positions").alias("position"))
    return rows.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id").select("row.*")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents: size, target and words taken of each, with its training positions."""
    return mix_sources(read_table(spark, tables, "documents"))
