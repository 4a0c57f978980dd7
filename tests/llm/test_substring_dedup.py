"""Repeated passages against plain counts of all windows."""

import re
from collections import Counter

import numpy as np
import pytest

from lodestar.llm import substring_dedup
from lodestar.sources import read_table


def brute_force(texts, span):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i: i + span]) for w in words for i in range(len(w) - span + 1))
    found = []
    for w in words:
        gone = {i + k for i in range(len(w) - span + 1) if counts[tuple(w[i: i + span])] > 1 for k in range(span)}
        found.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return found


@pytest.mark.parametrize("span, batch, block", [(3, 500, 300), (7, 8_000_000, 300), (35, 3000, 5000), (35, 8_000_000, 16_000_000)])
def test_equals_brute_force(spark, span, batch, block, monkeypatch):
    """Made-up texts that share passages of many lengths, around the shortest that counts."""
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", batch)
    monkeypatch.setattr(substring_dedup, "BLOCK_WORDS", block)
    rng = np.random.default_rng(span)
    shared = [" ".join(f"p{rng.integers(10**9)}" for _ in range(n)) for n in (span - 1, span, span + 1, 2 * span, 5 * span)]
    texts = [None, "", " \n ", "same " * 200, "a b c " * 50, " ".join("xy"[int(b)] for b in rng.integers(0, 2, 400)), "é \x1c Ü " * 40]
    for i in range(150):
        parts = [" ".join(f"w{rng.integers(10**9)}" for _ in range(rng.integers(0, 60)))]
        for _ in range(rng.integers(0, 4)):
            passage = shared[rng.integers(len(shared))].split()
            at = rng.integers(0, 4)
            parts += [" ".join(passage[at:]), "\n".join(f"w{rng.integers(30)}" for _ in range(rng.integers(0, 9)))]
        texts.append(" ".join(parts))
    texts += [texts[20]] * 2 + [texts[30] + " more"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, spans string").repartition(4)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substring_dedup.remove_repeated_passages(docs, span).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, span)


def test_rows_with_one_id(spark):
    text = " ".join(map(str, range(50)))
    rows = [(None, text), (None, text), (1, "a " + text), (2, None), (2, text[:40])]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, "", 50, 50), (None, "", 50, 50), (1, "a", 51, 50), (2, "", 0, 0), (2, text[:40], len(text[:40].split()), 0)], key=str)
    assert substring_dedup.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_corpus(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    rows = docs.orderBy("doc_id").collect()
    got = substring_dedup.remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == brute_force([r.text for r in rows], 35)
