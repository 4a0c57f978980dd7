"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.graph import connected_components, local_roots, split_groups
from lodestar.llm.text import pieces, row_key, texts_of
from lodestar.sources import read_table
from lodestar.sources.sinks import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Most fingerprints that one task compares with each other; larger groups are split.
GROUP = 4096


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``carried`` columns and ``fingerprint``, 64 bits as a long, of every whole text.

    The text is lower-cased (A-Z), cut into words and into shingles of ``words`` words
    joined by one space, repeats included; a text with fewer words is one shingle. A bit
    is set if it is set in over half of the shingles' XXH64 hashes. A text without words,
    or a null one, has fingerprint zero.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in pieces(batches, "text", 1_000_000):
            texts = texts_of(batch.column("text")).lowered()
            data, found = texts.data.tobytes(), np.zeros(len(texts), np.uint64)
            for k, (a, b) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())):
                split = data[a:b].split()
                if not split:
                    continue
                text = b" ".join(split)
                ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)) + 1) - 1
                starts = np.concatenate([[0], ends[:-1] + 1])
                n = max(1, len(split) - words + 1)
                spans = zip(starts[:n].tolist(), ends[-n:].tolist())
                hashes = np.fromiter((digest(text[s:e], SEED) for s, e in spans), np.uint64, n)
                bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
                votes = bits.sum(0, dtype=np.int64) * 2 > n
                found[k] = np.packbits(votes).view(">u8")[0]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found.view(np.int64))], [*kept, "fingerprint"])

    kept = ["doc_id", *carried]
    return docs.select(*kept, "text").mapInArrow(compute, docs.select(*kept, F.lit(0).cast("long").alias("fingerprint")).schema)


def segment_keys(fingerprint: Column, segments: int, max_bits: int) -> Column:
    """The table entries under which a fingerprint meets all others within ``max_bits``.

    The 64 bits are cut into segments. Two fingerprints that differ in at most
    ``max_bits`` = segments * r + a bits differ in at most r bits in one of the first a + 1
    segments, or in at most r - 1 bits in one of the others. So each fingerprint is
    entered under every value in the Hamming ball of that radius around each of its
    segments. Clearing set bits only is enough: of two values within r bits, both reach
    the value that has just their common bits.
    """
    radius, extra = divmod(max_bits, segments)
    bounds = [64 * k // segments for k in range(segments + 1)]
    keys = []
    for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
        reach = radius if k <= extra else radius - 1
        segment = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for size in range(reach + 1):
            for flipped in combinations(range(high - low), size):
                mask = sum(1 << bit for bit in flipped)
                value = segment.bitwiseAND(F.lit(~mask))
                whole = segment.bitwiseAND(F.lit(mask)) == mask
                keys.append(F.when(whole, F.struct(F.lit(k).alias("segment"), value.alias("value"))))
    return F.filter(F.array(*keys), lambda key: key.isNotNull())


def fingerprint_groups(found: DataFrame, max_bits: int = MAX_BITS, group: int = GROUP) -> DataFrame:
    """Add ``component_id`` and ``root`` to rows with ``doc_id`` and ``fingerprint``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked; the component
    is named by the smallest ``doc_id`` that can be reached. As ids may be repeated, ``root``, the
    smallest fingerprint that can be reached, is what tells components apart. Rows without an id link others
    like any row; a component in which no row has an id has a null name. Equal fingerprints are
    compared once. Segments are as long as the number of fingerprints allows (about its
    logarithm in bits), which changes the work but never the links. Each table entry
    returns links to one row of every linked set, not all pairs; entries with many
    fingerprints are split over tasks.
    """
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    segments = max(2, min(max_bits, 64 // max(16, distinct.count().bit_length())))
    entries = distinct.select("fingerprint", F.explode(segment_keys(F.col("fingerprint"), segments, max_bits)).alias("key"))
    entries = split_groups(entries.select("key.*", "fingerprint"), ["segment", "value"], F.col("fingerprint"), group)
    met = entries.groupBy("segment", "value", "tiles").agg(F.collect_list("fingerprint").alias("fingerprints"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("fingerprints")
            prints = lists.flatten().to_numpy()
            sizes = np.diff(lists.offsets.to_numpy())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            left, right = [], []
            rows, step = np.arange(len(prints)), 1
            while len(rows := rows[rows + step < len(prints)]) and len(rows := rows[owner[rows] == owner[rows + step]]):
                near = rows[np.bitwise_count((prints[rows] ^ prints[rows + step]).view(np.uint64)) <= max_bits]
                left.append(near)
                right.append(near + step)
                step += 1
            if left:
                roots = local_roots(len(prints), np.concatenate(left), np.concatenate(right))
                linked = np.flatnonzero(roots != np.arange(len(roots)))
                yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[roots[linked]])], ["a", "b"])

    edges = met.where(F.size("fingerprints") > 1).select("fingerprints").mapInArrow(links, "a long, b long")
    components = connected_components(edges).withColumnsRenamed({"node": "fingerprint", "component": "root"})
    rooted = distinct.join(components, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id", "root")
    return found.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents without words all have fingerprint zero and are linked like any others.
    A document without an id keeps its row and its links; ``component_id`` is null only where
    no linked document has an id.
    """
    checkpoint_root(docs.sparkSession)
    groups = fingerprint_groups(fingerprints(docs, words).checkpoint(), max_bits)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each linked group the one with the smallest id stays.

    One without an id stays only if no other in its group has one. Different texts that share an id
    are different documents.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.withColumn("_row", row_key("doc_id", "text"))
    groups = fingerprint_groups(fingerprints(docs, carried=("_row",)).checkpoint())
    first = groups.where("doc_id <=> component_id").groupBy("root").agg(F.min("_row").alias("_row"))
    return docs.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables, "documents"))
