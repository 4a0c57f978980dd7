"""Remove passages that stand in more than one place of a corpus, by relative Lempel-Ziv parsing.

The corpus is its own reference. It is cut into phrases at places that the words themselves
choose, so the same passage is cut alike wherever it stands, and the phrases are
indexed in blocks. Documents are factored against every block: a factor is the longest run
of phrases that the index knows from another place. Within a factor all is repeated. At its
two ends the repeated passage may stop inside a phrase; only there are windows looked up
one by one, in the same way.

A window of ``span`` words belongs to the phrase of its anchor, the run of a third as many words
within it that has the least hash. Equal windows have equal anchors, so a phrase needs
comparing only with phrases of its anchor, which are in one block.

Documents travel in batches, and a batch asks an index block once for each distinct phrase
that it holds. A passage in a third of all documents so costs its block one entry per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.text import combine, pieces, span_hashes, texts_of
from lodestar.sources import read_table
from lodestar.sources.sinks import checkpoint_root

SPAN = 35
#: Text in a batch of documents, and words that an index block covers.
BATCH_BYTES = 8_000_000
BLOCK_WORDS = 16_000_000
#: Words hashed at once; bounds memory only.
CHUNK = 1 << 17
#: What an index block says of a phrase: it stands elsewhere too; its windows are to be looked up.
REPEATED, OPEN = 1, 2


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring values, put together from runs of 1, 2, 4, ... values."""
    found, done, run, size = None, 0, values, 1
    while True:
        if length & size:
            found = run if found is None else combine(found[: len(values) - done - size + 1], run[done:])
            done += size
            if done == length:
                return found
        run, size = combine(run[:-size], run[size:]), 2 * size


def least_in_windows(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` neighbouring values."""
    size = 1
    while 2 * size <= length:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - length + size], values[length - size:])


@dataclass
class Phrases:
    """The phrases of some texts: first window, number of windows, and hashes of anchor and content."""

    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    windows: np.ndarray  # hash of the window at each word of all texts
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]


def find_phrases(column: pa.Array, span: int) -> Phrases:
    """Cut texts into phrases, so that every window of ``span`` words within a text is in exactly one."""
    texts = texts_of(column)
    starts, ends, owner = texts.words()
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    none = np.empty(0, np.uint64)
    if len(starts) < span:
        return Phrases(none.astype(np.int64), none.astype(np.int64), none, none, none, bounds)
    words = np.concatenate([span_hashes(texts.data, starts[at: at + CHUNK], ends[at: at + CHUNK]) for at in range(0, len(starts), CHUNK)])
    inside = np.flatnonzero(owner[: len(owner) - span + 1] == owner[span - 1:])
    seed = span // 3 + 1
    seeds, windows = run_hashes(words, seed), run_hashes(words, span)
    ranked = (seeds >> np.uint64(32) << np.uint64(32)) | np.arange(len(seeds), dtype=np.uint64)
    anchor = (least_in_windows(ranked, span - seed + 1)[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero((np.diff(inside, prepend=-2) > 1) | (np.diff(anchor, prepend=-1) != 0))
    first, count = inside[new], np.diff(new, append=len(inside))
    content = combine(combine(windows[first], windows[first + count - 1]), count.astype(np.uint64)) if len(new) else none
    return Phrases(first, count, seeds[anchor[new]], content, windows, bounds)


@dataclass
class Questions:
    """The distinct entries that a batch asks for, sorted by index block."""

    anchor: np.ndarray
    content: np.ndarray
    many: np.ndarray  # whether the batch itself has the entry more than once
    block: np.ndarray
    place: np.ndarray  # the entry of each occurrence


def questions(anchor: np.ndarray, content: np.ndarray, weight: np.ndarray, blocks: int) -> Questions:
    """Sort occurrences into distinct entries; the same on every call."""
    _, first, place = np.unique(content, return_index=True, return_inverse=True)
    block = (anchor[first] % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return Questions(anchor[first][order], content[first][order], (np.bincount(place, weight, len(first)) > 1)[order], block[order], rank[place])


def look_up(anchor: np.ndarray, content: np.ndarray, many: np.ndarray) -> np.ndarray:
    """What an index block says of each entry that the batches sent it, ``REPEATED`` and ``OPEN`` added up.

    An entry is open if other content has its anchor, and if it isn't known to be repeated
    anyway. Of repeated content, one batch gives its windows for the others to be found.
    """
    _, first, place = np.unique(content, return_index=True, return_inverse=True)
    repeated = np.bincount(place, 1 + many, len(first)) > 1
    _, kind = np.unique(anchor[first], return_inverse=True)
    contested = np.bincount(kind)[kind] > 1
    is_first = np.zeros(len(content), bool)
    is_first[first] = True
    return (REPEATED * repeated[place] + OPEN * (contested[place] & (~repeated[place] | is_first))).astype(np.uint8)


class Parser:
    """Factors a batch of documents, as far as the answers given allow."""

    def __init__(self, docs: bytes, span: int, blocks: int):
        self.docs, self.span, self.blocks = pa.ipc.open_stream(docs).read_next_batch(), span, blocks
        self.phrases = find_phrases(self.docs.column("text"), span)

    def about_phrases(self) -> Questions:
        p = self.phrases
        return questions(p.anchor, p.content, np.ones(len(p.first)), self.blocks)

    def about_windows(self, answers: np.ndarray) -> tuple[Questions, np.ndarray, np.ndarray]:
        """Questions about the windows of open phrases, these windows, and which phrases are repeated."""
        codes = answers[self.about_phrases().place]
        is_open, repeated = codes & OPEN > 0, codes & REPEATED > 0
        first, count = self.phrases.first[is_open], self.phrases.count[is_open]
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        windows = self.phrases.windows[at]
        return questions(windows, windows, np.repeat(1.0 + repeated[is_open], count), self.blocks), at, repeated

    def repeated_words(self, answers: np.ndarray, window_answers: np.ndarray) -> np.ndarray:
        """Whether each word of the batch is in a repeated passage."""
        asked, at, repeated = self.about_windows(answers)
        again = at[window_answers[asked.place] & REPEATED > 0]
        p, n = self.phrases, self.phrases.bounds[-1] + 1
        starts = np.bincount(np.concatenate([p.first[repeated], again]), minlength=n)
        ends = np.bincount(np.concatenate([(p.first + p.count - 1)[repeated], again]) + self.span, minlength=n)
        return np.cumsum(starts - ends)[:-1] > 0


def read_batches(docs: DataFrame) -> DataFrame:
    """Documents in compressed batches: ``batch`` (a name), ``docs`` and ``n_words``, at most."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def batch() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, waiting[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(pa.Table.from_batches(waiting).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([size // 2 + 1])], ["batch", "docs", "n_words"])

        for part in pieces(batches, "text"):
            waiting.append(part)
            size += len(texts_of(part.column("text")).data)
            if size >= BATCH_BYTES:
                yield batch()
                waiting, size = [], 0
        if waiting:
            yield batch()

    return docs.select("doc_id", "text").mapInArrow(read, "batch string, docs binary, n_words long")


def ask_index(batches: DataFrame, ask: Callable[[dict], Questions], name: str) -> DataFrame:
    """Add ``name``: the answers of all index blocks to the questions of each batch."""

    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            for row in part.to_pylist():
                q = ask(row)
                edges = [0, *(np.flatnonzero(np.diff(q.block)) + 1).tolist(), len(q.block)]
                for a, b in zip(edges, edges[1:]):
                    if b > a:
                        sent = [q.anchor[a:b].tobytes(), q.content[a:b].tobytes(), q.many[a:b].tobytes()]
                        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (row["batch"], int(q.block[a]), *sent)], ["batch", "block", "anchor", "content", "many"])

    def reply(table: pa.Table) -> pa.Table:
        entries = [np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("anchor", np.uint64), ("content", np.uint64), ("many", bool))]
        sizes = np.array([len(x) for x in table["many"].to_pylist()])
        codes = [x.tobytes() for x in np.split(look_up(*entries), np.cumsum(sizes)[:-1])]
        return pa.table({"batch": table["batch"], "block": table["block"], "codes": pa.array(codes, pa.binary())})

    asked = batches.mapInArrow(send, "batch string, block long, anchor binary, content binary, many binary")
    answers = asked.groupBy("block").applyInArrow(reply, "batch string, block long, codes binary")
    answers = answers.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("block", "codes"))).alias(name))
    return batches.join(answers, "batch", "left")


def _codes(answers: list[dict] | None) -> np.ndarray:
    return np.frombuffer(b"".join(a["codes"] for a in answers or []), np.uint8)


def remove_repeated_passages(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """Texts without the words of any ``span``-word passage that also starts at another place.

    ``docs`` has ``doc_id`` and ``text``. Words are separated by ASCII blanks. Every place where a
    passage stands loses it, the first one too, within one text as well as between texts; what is
    repeated is judged on the texts as they came. Repeated rows are texts of their own, so they
    lose all passages of ``span`` words. A null text has no words; ids may be null or repeated.

    Returns ``doc_id``, ``text`` (the words left, joined by one space), ``n_words`` and ``n_removed``.
    """
    checkpoint_root(docs.sparkSession)
    batches = read_batches(docs).checkpoint()
    blocks = max(1, -(-(batches.agg(F.sum("n_words")).first()[0] or 0) // BLOCK_WORDS))
    known = ask_index(batches, lambda row: Parser(row["docs"], span, blocks).about_phrases(), "phrases")
    known = ask_index(known, lambda row: Parser(row["docs"], span, blocks).about_windows(_codes(row["phrases"]))[0], "windows")

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            for row in part.to_pylist():
                parser = Parser(row["docs"], span, blocks)
                gone = parser.repeated_words(_codes(row["phrases"]), _codes(row["windows"]))
                bounds, texts, removed = parser.phrases.bounds, [], []
                for a, b, text in zip(bounds, bounds[1:], parser.docs.column("text").cast(pa.binary())):
                    words = (text.as_py() or b"").split()
                    removed.append(int(gone[a:b].sum()))
                    texts.append(b" ".join(compress(words, (~gone[a:b]).tolist()) if removed[-1] else words))
                columns = [parser.docs.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(bounds)), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    return known.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each document has and loses as repeated passages, and a digest of the rest."""
    left = remove_repeated_passages(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
