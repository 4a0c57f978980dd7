"""Token ids in bit-packed files that NumPy can read at any place.

A file holds the ids of many documents in ascending order of document id. Each id takes
the least number of bits that the vocabulary needs. Ids are packed in blocks of 64 ids,
which take exactly ``bits`` 64-bit words, so no block shares a word with another one.
Layout, all little-endian:

* the blocks of all ids, written in chunks;
* for each document its id (int64) and the number of ids before it in the file (int64);
* for each chunk its byte offset (int64) and the number of ids before it (int64);
* five int64 values: bits, documents, chunks, ids, and the format's mark.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.packing import END_ID, VOCABULARY
from lodestar.llm.text import pieces
from lodestar.llm.tokens import ENCODED_AT_ONCE, word_tokenizer
from lodestar.sources import read_table
from lodestar.sources.sinks import checkpoint_root

MARK = 0x31534B4F54
BLOCK = 64
#: Ids in a chunk, the unit of writing; a multiple of the block.
CHUNK = 1 << 20
#: Documents in a file.
FILE_DOCUMENTS = 20_000


def bits_for(vocabulary_size: int) -> int:
    """The least number of bits that tells all ids apart."""
    return max(1, (vocabulary_size - 1).bit_length())


def moved_as(vocabulary_size: int) -> type:
    """The smallest integer type that holds every id, for ids on their way to a file."""
    return np.uint16 if vocabulary_size <= 1 << 16 else np.uint32


def pack_bits(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids as 64-bit words, ``bits`` words for each 64 ids; the last block is filled with zeros."""
    rows = np.zeros((-(-len(ids) // BLOCK), BLOCK), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(rows), bits), np.uint64)
    for k in range(BLOCK):
        word, shift = divmod(k * bits, 64)
        words[:, word] |= rows[:, k] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= rows[:, k] >> np.uint64(64 - shift)
    return words.reshape(-1)


def unpack_bits(words: np.ndarray, bits: int) -> np.ndarray:
    """The ids of whole blocks, fill included."""
    words = words.reshape(-1, bits)
    ids = np.empty((len(words), BLOCK), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for k in range(BLOCK):
        word, shift = divmod(k * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        ids[:, k] = value & mask
    return ids.reshape(-1)


class TokenWriter:
    """Writes one file, a chunk at a time; its index stays in memory until the end."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.docs, self.starts, self.chunks = [], [], []
        self.total = self.place = self.held = 0
        self.waiting: list[np.ndarray] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.starts.append(self.total)
        self.total += len(ids)
        self.held += len(ids)
        self.waiting.append(ids)
        if self.held >= CHUNK:
            self._flush(self.held // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        data = pack_bits(ids[:n], self.bits).astype("<u8").tobytes()
        self.chunks.append((self.place, self.total - len(ids)))
        self.stream.write(data)
        self.place += len(data)
        self.waiting, self.held = [ids[n:]], len(ids) - n

    def close(self) -> None:
        if self.held:
            self._flush(self.held)
        end = [self.bits, len(self.docs), len(self.chunks), self.total, MARK]
        for part in (self.docs, self.starts, *zip(*self.chunks), end):
            self.stream.write(np.array(part, "<i8").tobytes())
        self.stream.close()


class TokenReader:
    """Random access to one file through a seekable stream."""

    def __init__(self, stream):
        self.stream, size = stream, stream.size()
        self.bits, n_docs, n_chunks, self.total, mark = self._numbers(size - 40, 5).tolist()
        if mark != MARK:
            raise ValueError("not a token file")
        index = self._numbers(size - 40 - 16 * (n_docs + n_chunks), 2 * (n_docs + n_chunks))
        self.docs, starts = index[:n_docs], index[n_docs: 2 * n_docs]
        self.places, self.firsts = index[2 * n_docs: 2 * n_docs + n_chunks], index[2 * n_docs + n_chunks:]
        self.bounds = np.append(starts, self.total)

    def _numbers(self, at: int, n: int, kind: str = "<i8") -> np.ndarray:
        self.stream.seek(at)
        return np.frombuffer(self.stream.read(8 * n), kind)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; reads only the blocks that hold them."""
        found = []
        while start < stop:
            chunk = int(np.searchsorted(self.firsts, start, "right")) - 1
            first = int(self.firsts[chunk])
            end = min(stop, int(self.firsts[chunk + 1]) if chunk + 1 < len(self.firsts) else self.total)
            block, last = (start - first) // BLOCK, -(-(end - first) // BLOCK)
            words = self._numbers(int(self.places[chunk]) + 8 * self.bits * block, self.bits * (last - block), "<u8")
            found.append(unpack_bits(words, self.bits)[start - first - block * BLOCK: end - first - block * BLOCK])
            start = end
        return np.concatenate(found) if found else np.empty(0, np.uint32)

    def document(self, k: int) -> np.ndarray:
        """The ids of the k-th document of the file."""
        return self.ids(int(self.bounds[k]), int(self.bounds[k + 1]))

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of each document in turn, unpacked many documents at a time."""
        at = 0
        while at < len(self.docs):
            first = int(self.bounds[at])
            stop = max(at + 1, int(np.searchsorted(self.bounds, first + CHUNK, "right")) - 1)
            ids = self.ids(first, int(self.bounds[stop]))
            yield from np.split(ids, self.bounds[at + 1: stop] - first)
            at = stop


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts and write them to ``folder``, a new folder that the cluster shares.

    Returns the list of files: ``file`` (its rank), ``path``, ``documents`` and ``ids``.
    The ranges of document ids that go to each file come from quantiles of the id column
    alone, so texts are encoded once and only ids are shuffled. A file appears
    under its name when it is complete; a task that runs again writes the same bytes. A
    null text gives the end id alone. Rows without an id are left out, as the order has no
    place for them; rows with equal ids stand side by side, ordered by their ids' bytes.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    n_files = -(-docs.count() // FILE_DOCUMENTS)
    cuts = []
    if n_files > 1:
        shares = [k / n_files for k in range(1, n_files)]
        cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100 * n_files)).first()[0]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        kind = moved_as(encoder.size)
        for batch in pieces(batches, "text", ENCODED_AT_ONCE):
            ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(batch.column("text").to_pylist())]
            data = [x.astype(kind).tobytes() for x in ids]
            file = np.searchsorted(cuts, batch.column("doc_id").to_numpy(), "left")
            columns = [pa.array(file, pa.int32()), batch.column("doc_id"), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        size = word_tokenizer(tokenizer).size
        bits, kind = bits_for(size), moved_as(size)
        now, writer, part, done = None, None, "", []

        def finish():
            writer.close()
            name = f"{root}/{now:08d}.tokens"
            store.move(part, name)
            done.append((now, name, len(writer.docs), writer.total))

        for batch in batches:
            for file, doc, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if file != now:
                    if writer:
                        finish()
                    now, part = file, f"{root}/{file:08d}.{uuid.uuid4().hex}"
                    writer = TokenWriter(store.open_output_stream(part), bits)
                writer.add(doc, np.frombuffer(ids, kind))
        if writer:
            finish()
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "path", "documents", "ids"), x)) for x in done], pa.schema([("file", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

    encoded = docs.mapInArrow(encode, "file int, doc_id long, ids binary")
    dealt = encoded.repartitionById(len(cuts) + 1, F.col("file")).sortWithinPartitions("file", "doc_id", "ids")
    return dealt.mapInArrow(write, "file int, path string, documents long, ids long").checkpoint()


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, in this and earlier files; the
    checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                with store.open_input_file(path) as stream:
                    reader = TokenReader(stream)
                    sums = [zlib.crc32(ids.astype("<u4")) for ids in reader.documents()]
                    columns = [pa.array(reader.docs), pa.array(reader.bounds[:-1] + start), pa.array(np.diff(reader.bounds)), pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    each = files.select("file", "path", "start").repartition(max(1, files.count()), "file")
    return each.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files under the shared work folder and read them back."""
    folder = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return read_token_files(write_token_files(read_table(spark, tables, "documents"), tokenizer, folder), folder)
