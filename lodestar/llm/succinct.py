"""A compact n-gram trie: Elias-Fano coded levels with quantised probabilities, mapped from disk."""

from __future__ import annotations

import math
import tempfile

import numpy as np

from lodestar.llm.token_files import pack_bits

_ONE = np.uint64(1)
_WORD = np.uint64(63)


def mapped(values: np.ndarray) -> np.ndarray:
    """The same array in a temporary file without a name, mapped into memory."""
    if not values.nbytes:
        return values
    file = tempfile.TemporaryFile()
    file.write(values.tobytes())
    file.flush()
    return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """An ascending sequence in about 2 + log2(largest / length) bits per value.

    The low bits of the values lie side by side. The high parts are unary: a one for each
    value, after as many zeros as the high part has grown. Running counts of
    zeros and of ones for every 64 bits lead to the values with a given high part or rank.
    """

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, np.uint64)
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bits = max(1, int(math.log2(max(2, top / max(1, self.n)))))
        self.low = mapped(np.append(pack_bits(values & np.uint64((1 << self.low_bits) - 1), self.low_bits), np.uint64(0)))
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.highest = int(high[-1]) if self.n else -1
        bits = np.zeros(-(-(self.n + self.highest + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(self.n)] = 1
        words = np.packbits(bits, bitorder="little").view("<u8")
        self.high = mapped(words)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words).astype(np.int64))])
        self.ones, self.zeros = mapped(ones), mapped(np.arange(len(ones)) * 64 - ones)

    @staticmethod
    def _place(k: np.ndarray, before: np.ndarray, high: np.ndarray, flip: np.uint64) -> np.ndarray:
        """Position of bit number k of a kind; ``before`` counts those bits ahead of each word."""
        word = np.searchsorted(before, k, "right") - 1
        left = (k - before[word]).astype(np.uint8)
        bits, place = high[word] ^ flip, np.zeros(len(k), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            skip = here <= left
            left = np.where(skip, left - here, left)
            step = np.where(skip, np.uint64(width), np.uint64(0))
            bits, place = bits >> step, place + step
        return word * 64 + place.astype(np.int64)

    def _place_of_zero(self, k: np.ndarray) -> np.ndarray:
        return self._place(k, self.zeros, self.high, ~np.uint64(0))

    def at(self, rank: np.ndarray) -> np.ndarray:
        """The values with these ranks."""
        high = self._place(rank, self.ones, self.high, np.uint64(0)) - rank
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | self._low(rank)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & _WORD
        value = (self.low[word] >> shift) | ((self.low[word + 1] << _ONE) << (_WORD - shift))
        return value & np.uint64((1 << self.low_bits) - 1)

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the first value not below each wanted one, and whether it is equal."""
        wanted = np.asarray(wanted, np.uint64)
        high = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        inside = high <= self.highest
        high = np.minimum(high, max(self.highest, 0))
        if not self.n:
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        first = np.where(high > 0, self._place_of_zero(np.maximum(high - 1, 0)) - high + 1, 0)
        last = self._place_of_zero(high) - high
        low, at, end = wanted & np.uint64((1 << self.low_bits) - 1), first.copy(), last.copy()
        open_ = np.flatnonzero(at < end)
        while len(open_):
            middle = (at[open_] + end[open_]) // 2
            below = self._low(middle) < low[open_]
            at[open_] = np.where(below, middle + 1, at[open_])
            end[open_] = np.where(below, end[open_], middle)
            open_ = open_[at[open_] < end[open_]]
        equal = inside & (at < last)
        equal[equal] = self._low(at[equal]) == low[equal]
        return np.where(inside, at, self.n), equal


class Quantiser:
    """Positive shares as evenly spaced steps of their logarithm; code 0 means none."""

    def __init__(self, least: float, kind=np.uint8):
        self.kind, self.least = kind, math.log(least)
        self.step = -self.least / (np.iinfo(kind).max - 1) or 1.0

    def encode(self, shares: np.ndarray) -> np.ndarray:
        logs = np.log(np.maximum(shares, 1e-300))
        return np.where(shares > 0, np.clip(np.round((logs - self.least) / self.step), 0, None) + 1, 0).astype(self.kind)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        table = np.exp(self.least + self.step * (np.arange(np.iinfo(self.kind).max + 1) - 1.0))
        table[0] = 0
        return table[codes]


class Level:
    """The successors of all contexts of a trie, with a code for each.

    Monotone pointers tell where the range of each context starts. A range counts on from
    the last value of the range before, so that the whole level ascends.
    """

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, n_contexts: int, codes: np.ndarray):
        """``contexts`` (ranks in the level above) ascend, and so do the ``successors`` of each."""
        starts = np.searchsorted(contexts, np.arange(n_contexts + 1))
        last = np.zeros(n_contexts, np.uint64)
        filled = starts[1:] > starts[:-1]
        last[filled] = successors[starts[1:][filled] - 1].astype(np.uint64) + _ONE
        base = np.cumsum(last) - last
        self.pointers, self.values = EliasFano(starts), EliasFano(base[contexts] + successors + _ONE)
        self.codes, self.fanout = mapped(codes), np.diff(starts)

    def find(self, contexts: np.ndarray, fanout: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Search ``fanout`` successors below each context: their ranks, and whether they are there."""
        if not self.values.n:
            return np.zeros(len(successors), np.int64), np.zeros(len(successors), bool)
        start, end = (self.pointers.at(contexts + i).astype(np.int64) for i in (0, 1))
        base = np.where(start > 0, self.values.at(np.maximum(start - 1, 0)), np.uint64(0))
        rank, found = self.values.successor(np.repeat(base, fanout) + successors + _ONE)
        return rank, found & (rank < np.repeat(end, fanout))

    def codes_of(self, rank: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Code of each successor found, 0 for the others."""
        codes = np.zeros(len(rank), self.codes.dtype)
        codes[found] = self.codes[rank[found]]
        return codes
