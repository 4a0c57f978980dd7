"""Remembered word ids against the plain tokenizer on made-up, deliberately awkward texts."""

import gc
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lodestar.llm import text as text_module
from lodestar.llm import tokens
from lodestar.llm.tokens import WordTokenizer, word_tokenizer

PARTS = [*"aAzZ09 _-.,!?'\"<>|/#\n\t", " ", " ", "\u0130", "\u0131", "\u0307", "\u0301", "\u1e9e", "\u00df", "\u03a3", "\u03c3", "\u00a0", "\u2028", "\ufb01", "\u01c5", "\u0345",
         "\u4e2d", "\uac00", "\u0627\u0644", "\u0e01\u0e33", "\U0001f600", "\u200d", "\u00ad", "\x1c", "\x85", "\u2019s", "'s", "'LL", "word", "The", "BILG\u0130.", "<|endoftext|>", "<|", "|>"]


@pytest.mark.parametrize("seed", range(4))
def test_same_ids_as_the_plain_tokenizer(tokenizer, seed):
    rng = np.random.default_rng(seed)
    texts = ["".join(PARTS[i] for i in rng.integers(0, len(PARTS), rng.integers(1, 25))) for _ in range(15_000)]
    plain = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, ids, p in zip(texts, WordTokenizer(tokenizer).encode(texts), plain) if ids.tolist() != p.ids]
    assert not wrong, (len(wrong), wrong[:10])


def test_words_are_remembered_between_tasks(tokenizer, monkeypatch):
    """Made-up words: each is encoded once, however often it comes back with other capitals or punctuation."""
    encoder = word_tokenizer(tokenizer)
    asked = []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (asked.extend(words), learn(words)))
    plain = Tokenizer.from_file(tokenizer)
    for text in ("Quorvane zelbrith, zelbrith.", "(quorvane) zelbrith; ZELBRITH!"):
        assert [ids.tolist() for ids in word_tokenizer(tokenizer).encode([text])] == [plain.encode(text, add_special_tokens=False).ids]
    assert asked.count("zelbrith") == 1
    assert not [word for word in asked if "zelbrith" in word and word != "zelbrith"]


def test_remembered_words_take_little_memory(tokenizer):
    """Made-up words: what a worker keeps between tasks is a few dozen bytes a word, not Python objects."""
    encoder = WordTokenizer(tokenizer)
    text = " ".join(f"w{k}x" for k in range(50_000))
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
    for _ in encoder.encode([text]):
        pass
    gc.collect()
    kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert kept < 80 * 50_000


def test_memory_goes_back_after_each_batch(monkeypatch):
    returned = []
    monkeypatch.setattr(text_module, "return_memory", lambda: returned.append(len(seen)))
    seen = []
    batch = pa.RecordBatch.from_pydict({"text": ["ab", "cd", None, "ef"]})
    for piece in text_module.pieces(iter([batch, batch]), "text", 4):
        seen += piece.column("text").to_pylist()
    assert seen == 2 * ["ab", "cd", None, "ef"]
    assert returned == [4, 8]


def test_words_not_used_for_long_are_forgotten_first(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    encoder = WordTokenizer(tokenizer)
    plain = Tokenizer.from_file(tokenizer)
    for text in ("red green", "blue green", "white", "green red black white brown", ""):
        assert [ids.tolist() for ids in encoder.encode([text])] == [plain.encode(text, add_special_tokens=False).ids]
        if text == "white":
            assert sorted(encoder.words.to_pylist()) == ["blue", "green", "white"]


def test_letters_that_normalisation_splits(tokenizer):
    texts = ["क़.", "aक़, b", "יִ!", "İ;", "café, Été."]
    plain = Tokenizer.from_file(tokenizer)
    assert [x.tolist() for x in WordTokenizer(tokenizer).encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
