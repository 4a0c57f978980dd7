"""Pack documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.order import running_total
from lodestar.llm.text import pieces
from lodestar.llm.tokens import ENCODED_AT_ONCE, word_tokenizer
from lodestar.sources import read_table

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode each text, end it with ``end_id`` and cut what is longer than a sequence.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers). A null text counts as empty
    and gives one piece with the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in pieces(batches, "text", ENCODED_AT_ONCE):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                data = ids.tobytes() + end_id.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at: at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def match_rounds(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rounds of best fit between documents and gaps, both sorted by size.

    Documents of one length, and sequences with one gap, are alike; so a round works on
    runs of them. ``counts`` has the number of documents by length. In a round the
    longest waiting documents come first, and each goes to the smallest gap that holds
    it and is still free; a gap takes as many documents of that length as fit. Ranks
    settle who gets which: the next documents in rank go to the next sequences in the run. Then
    the gaps shrink, and the next round begins. Sequences are opened for what is waiting
    when no gap can take a document.

    Returns one row for each match: length, first document's rank within its length,
    documents, first sequence, documents per sequence, offset in the sequence.
    """
    waiting = {length: [0, n] for length, n in counts.items() if n}
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), sorted
    matches, opened = [], 0
    while waiting:
        longest = max(waiting)
        if not gaps or gaps[-1][0] < longest:
            widest = gaps[-1][0] if gaps else 0
            room = sum(gap * n for gap, _, n in gaps)
            total = sum(length * n for length, (_, n) in waiting.items())
            stuck = sum(length * n for length, (_, n) in waiting.items() if length > widest)
            new = -(-max(total - room, stuck) // capacity)
            gaps.append((capacity, opened, new))
            opened += new
        after = []
        for length in sorted(waiting, reverse=True):
            rank, n = waiting[length]
            while n:
                at = bisect.bisect_left(gaps, (length, -1, -1))
                if at == len(gaps):
                    break
                gap, first, free = gaps.pop(at)
                each = gap // length
                used = min(free, -(-n // each))
                if used < free:
                    gaps.insert(at, (gap, first + used, free - used))
                took = min(n, used * each)
                matches.append((length, rank, took, first, each, capacity - gap))
                full, rest = divmod(took, each)
                after += [(gap - each * length, first, full)] * (full > 0 and gap > each * length)
                after += [(gap - rest * length, first + full, 1)] * (rest > 0)
                rank, n = rank + took, n - took
            if n:
                waiting[length] = [rank, n]
            else:
                del waiting[length]
        gaps = sorted(gaps + after)
    return np.array(matches, np.int64).reshape(-1, 6)


def pack(parts: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    The rows are range-sorted by length and numbered across partitions. What the driver
    sees is one count per length, at most ``capacity`` numbers whatever the corpus size;
    it runs the matching rounds on them. Each row then finds its place by its rank.
    ``order`` makes the order of rows of one length repeatable. Sequences hold their rows
    without holes from offset 0. An empty table gives an empty result.
    """
    ranked = running_total(parts, ["length", *order], F.lit(1), "_rank")
    counts = dict(ranked.groupBy("length").count().collect())
    starts, total = {}, 0
    for length in sorted(counts):
        starts[length] = total
        total += counts[length]
    matches = match_rounds(counts, capacity)
    first = matches[:, 1] + np.array([starts[x] for x in matches[:, 0]], np.int64)
    by_rank = np.argsort(first)
    first, matches = first[by_rank], matches[by_rank]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(first, rank, "right") - 1
            length, _, _, sequence, each, offset = matches[at].T
            turn, slot = np.divmod(rank - first[at], each)
            kept = [n for n in batch.schema.names if n != "_rank"]
            placed = [pa.array(sequence + turn), pa.array(offset + slot * length)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *placed], [*kept, "sequence_id", "offset"])

    kept = ranked.drop("_rank")
    schema = kept.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize whole texts and pack them; one row per piece with its sequence and offset."""
    return pack(token_pieces(docs, tokenizer), ["doc_id", "piece", "start", "ids_crc32"])


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens with the tokenizer in ``TOKENIZER_DIR``."""
    return packed_documents(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
