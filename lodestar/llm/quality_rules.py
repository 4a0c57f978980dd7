"""Quality rules for texts: counts that speak for themselves, and divergence from normal text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.text import BLANK, Texts, combine, pieces, span_hashes, texts_of
from lodestar.sources import read_table
from lodestar.sources.sinks import checkpoint_root

LEAST_WORDS = 50
#: Largest share of words in repeated three-word windows.
MOST_REPEATED = 0.5
#: Common words of each language, for the word histogram.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with by be this from or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au plus avec",
    "es": "de la que el en y los se del las un por con no una su para es al lo",
}
WORDS = sorted({word for words in COMMON_WORDS.values() for word in words.split()})
#: Character classes: small letters, capitals, digits, blanks, punctuation, other ASCII signs, letters beyond ASCII.
CLASSES = 7
#: Texts with fewer words tell too little for the word histogram.
LEAST_HISTOGRAM_WORDS = 100
#: Largest distance of the character classes from the nearest language.
MOST_CLASS_DISTANCE = 0.28
#: The same for common words; short texts stray further, by this over the root of their words.
MOST_WORD_DISTANCE, STRAY = 0.24, 1.2

_CLASS = np.full(256, 5)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[BLANK] = 0, 1, 2, 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[128:192], _CLASS[192:] = CLASSES, 6  # bytes that go on with a character do not count
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _word_hashes() -> np.ndarray:
    data = [w.encode() for w in WORDS]
    ends = np.cumsum([len(w) for w in data])
    return span_hashes(np.frombuffer(b"".join(data), np.uint8), ends - [len(w) for w in data], ends)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether an equal one exists, and whether an equal one comes before it."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]]) if len(keys) else np.zeros(0, bool)
    later, any_equal = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same
    any_equal[order] = same | np.append(same[1:], False) if len(keys) else same
    return any_equal, later


def measure(texts: Texts) -> tuple[list[np.ndarray], np.ndarray]:
    """The five counts of each text, and its two histograms side by side."""
    starts, ends, owner = texts.words()
    n = len(texts)
    n_words = np.bincount(owner, minlength=n)
    kinds = _CLASS[texts.data]
    chars = texts.per_text((kinds != 3) & (kinds != CLASSES))

    lines, line_ends, line_owner = texts.spans(texts.data != 10)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, lines)
    lines, line_ends, line_owner = lines[with_word], line_ends[with_word], line_owner[with_word]
    _, again = repeated(combine(span_hashes(texts.data, lines, line_ends), line_owner))

    word = span_hashes(texts.data, starts, ends)
    covered = np.zeros(len(word), bool)
    if len(word) > 2:
        window = combine(combine(combine(word[:-2], word[1:-1]), word[2:]), owner[:-2])
        inside = owner[:-2] == owner[2:]
        twice = np.zeros(len(window), bool)
        twice[inside] = repeated(window[inside])[0]
        for k in range(3):
            covered[k: k + len(twice)] |= twice

    plain = ends - (_STOP[texts.data[ends - 1]] & (ends - starts > 1)) if len(ends) else ends
    hashes, known = span_hashes(texts.lowered().data, starts, plain), _word_hashes()
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)]
    at = np.where(known[at] == hashes, at, len(known))
    by_class = np.bincount(np.repeat(np.arange(n), np.diff(texts.bounds)) * (CLASSES + 1) + kinds, minlength=n * (CLASSES + 1))
    by_word = np.bincount(owner * (len(known) + 1) + at, minlength=n * (len(known) + 1))
    histograms = np.hstack([by_class.reshape(n, -1)[:, :CLASSES], by_word.reshape(n, -1)])
    counts = [n_words, chars, texts.per_text(_SYMBOL[texts.data]), np.bincount(line_owner[again], minlength=n), np.bincount(owner[covered], minlength=n)]
    return counts, histograms


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of ``a`` from the histogram ``b``."""
    p = a / np.maximum(a.sum(1, keepdims=True), 1)
    q = np.broadcast_to(b / max(b.sum(), 1), p.shape)
    middle = np.maximum((p + q) / 2, 1e-300)
    parts = [np.sum(x * np.log2(np.maximum(x, 1e-300) / middle), axis=1) for x in (p, q)]
    return np.sqrt(np.maximum(0, sum(parts) / 2))


def check_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every whole text.

    ``base_failed`` marks texts of fewer than 50 words, or with more than half of their
    words in three-word windows that the text repeats. The others are compared with normal
    text: the histograms of character classes and of common words, summed over all
    documents of each language, are the references, and a text fails if it is far from all
    of them in either histogram by Jensen-Shannon distance. The word histogram is left out
    for texts under 100 words. A null text has no words. Without documents in a known
    language there are no references, and only the counts decide.
    """
    checkpoint_root(docs.sparkSession)
    counts = [f"{c} long" for c in _COUNTS]
    names = ["doc_id", "lang", *_COUNTS, "histograms"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            numbers, histograms = measure(texts_of(batch.column("text")))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(histograms.reshape(-1).astype(np.int32)), histograms.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *map(pa.array, numbers), lists], names)

    measured = docs.select("doc_id", "lang", "text").mapInArrow(count, ", ".join(["doc_id long", "lang string", *counts, "histograms array<int>"])).checkpoint()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            langs, rows = np.array(batch.column("lang").to_pylist(), object), matrix(batch)
            for lang in COMMON_WORDS:
                totals[lang] = totals.get(lang, 0) + rows[langs == lang].sum(0)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(total)), pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["lang", "bin", "n"])

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("histograms").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)

    sums = measured.select("lang", "histograms").mapInArrow(add_up, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    references: dict[str, np.ndarray] = {}
    for row in sums.collect():
        references.setdefault(row.lang, np.zeros(CLASSES + len(WORDS) + 1))[row.bin] = row.n
    normal = [r for r in references.values() if r.any()]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, n_words, repeats = matrix(batch), batch.column("n_words").to_numpy(), batch.column("n_repeat_words").to_numpy()
            zero = np.zeros(len(rows))
            by_class = np.min([distance(rows[:, :CLASSES], r[:CLASSES]) for r in normal] or [zero], axis=0)
            by_word = np.min([distance(rows[:, CLASSES:], r[CLASSES:]) for r in normal] or [zero], axis=0)
            failed = (n_words < LEAST_WORDS) | (repeats > MOST_REPEATED * n_words)
            far = by_word > MOST_WORD_DISTANCE + STRAY / np.sqrt(np.maximum(n_words, 1))
            strange = (by_class > MOST_CLASS_DISTANCE) | (far & (n_words >= LEAST_HISTOGRAM_WORDS))
            verdicts = [pa.array(x) for x in (failed, ~failed & ~strange, by_class, by_word)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", *_COUNTS)), *verdicts], ["doc_id", *_COUNTS, *verdict_names])

    verdict_names = ["base_failed", "kept", "class_distance", "word_distance"]
    kinds = ["base_failed boolean", "kept boolean", "class_distance double", "word_distance double"]
    return measured.mapInArrow(judge, ", ".join(["doc_id long", *counts, *kinds]))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return check_quality(read_table(spark, tables, "documents"))
