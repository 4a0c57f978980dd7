"""Vectorised work on the bytes of many texts at once.

Spark hands a task its rows as Arrow batches. The functions here look at the bytes of
all texts of such a batch together with NumPy, so no Python object is made per word.
A word is a run of bytes other than the six ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20_240_607).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = np.asarray(h, np.uint64)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of the ordered pair of two hashes."""
    return mix(np.asarray(a, np.uint64) * np.uint64(3) + mix(b))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span ``data[start:end]``; equal bytes, equal hash."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    values = _BYTE_VALUES[data[place + np.repeat(starts, lengths)]] * powers[place]
    return mix(np.add.reduceat(values, first))


@dataclass
class Texts:
    """The bytes of several texts, one after another; text i is ``data[bounds[i]:bounds[i+1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(LOWER[self.data], self.bounds)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.diff(total[self.bounds])

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes within a text: starts, ends and text numbers."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, self.owner(starts)

    def owner(self, places: np.ndarray) -> np.ndarray:
        """The text number of each byte position."""
        return np.searchsorted(self.bounds, places, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of all words."""
        return self.spans(~BLANK[self.data])


def texts_of(column: pa.Array) -> Texts:
    """The bytes of an Arrow string column; a null counts as an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if not len(column) or bounds[-1] == bounds[0]:
        return Texts(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]: bounds[-1]]
    return Texts(data, bounds - bounds[0])


def row_key(*columns: str) -> Column:
    """A 64-bit number that tells rows apart by these columns, also where some are null or an id is repeated."""
    return F.xxhash64(*[F.xxhash64(c) for c in columns])


def return_memory() -> None:
    """Give the system back what Arrow and NumPy have freed; else a worker, which outlives its tasks, keeps the most it ever took."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in one piece have about ``size`` bytes (or are a single text)."""
    for batch in batches:
        ends = texts_of(batch.column(column)).bounds[1:]
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop
        del batch
        return_memory()
