"""Token ids of whole texts, with a public tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Most words that a worker remembers, but for those of the texts at hand. Bounds memory only.
REMEMBERED = 700_000
#: Bytes of text to encode at a time: each distinct word in them is looked up once.
ENCODED_AT_ONCE = 5_000_000
WORD_END = "</w>"
#: A letter and the punctuation after it, between which no token goes on. Left out are apostrophes, which can start a
#: token such as 's, and letters that normalisation turns into a letter and a mark, as a mark joins punctuation.
LETTER_END = (r"([^\P{L}\x{130}\x{958}-\x{95F}\x{9DC}-\x{9DF}\x{A33}-\x{A5E}\x{B5C}\x{B5D}\x{F43}-\x{F69}\x{FB1D}-\x{FB4E}])"
              r"([!-&(-/:-@\[-`{-~])")
SPECIAL = "<|"


def spaced(texts: pa.Array) -> pa.Array:
    """A-Z in lower case and a blank where a word's letters end; unchanged where a special token may start."""
    cut = pc.replace_substring_regex(pc.ascii_lower(texts), LETTER_END, r"\1 \2")
    return pc.if_else(pc.match_substring(texts, SPECIAL), texts, cut)


def words_of(texts: pa.Array) -> pa.Array:
    """Lists of the texts' words, punctuation after letters as words of their own."""
    words = pc.ascii_split_whitespace(spaced(texts))
    if pc.any(pc.match_substring(texts, SPECIAL)).as_py():
        words = pa.ListArray.from_arrays(words.offsets, spaced(words.flatten()).cast(pa.string()))
        words = pc.ascii_split_whitespace(pc.binary_join(words, " ").cast(pa.large_string()))
    return words


def encoded(tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class WordTokenizer:
    """Ids by the ``tokenizers`` library, each distinct word encoded once.

    For byte-pair tokenizers that lower-case, drop white space and mark word ends with
    ``</w>``: no token crosses white space, so the ids of a text are the ids of its
    blank-separated words in turn, and the words' ids can be remembered. Words that
    differ only in the case of A-Z share an entry, except where ``<|`` may start a special token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        # Words of a to z are left as they are by normalisation, so the model can take them at once.
        self.bare = Tokenizer(self.tokenizer.model)
        self.bare.pre_tokenizer = WhitespaceSplit()
        self.size = self.tokenizer.get_vocab_size()
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        # The words known so far, those used last first, and their ids. In Arrow they take a fraction of the memory of Python's objects.
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for an empty or null one."""
        lists = words_of(pa.array(texts, pa.large_string()).fill_null(""))
        words = lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        _, bounds, data = ids.buffers()
        ends = np.frombuffer(bounds, np.int64)[lists.offsets.to_numpy()] // 4 if len(ids) else np.zeros(len(lists) + 1, int)
        data = np.frombuffer(data or b"", np.uint32)
        for start, end in zip(ends, ends[1:]):
            yield data[start:end]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. Those not used for long are forgotten first."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        place = at.cast(pa.int64()).fill_null(-1).to_numpy().copy()
        place[place < 0] = np.arange(len(self.words), len(self.words) + len(new))
        if len(new):
            self._learn(new.to_pylist())
        ids = self.ids.take(pa.array(place))
        unused = np.ones(len(self.words), bool)
        unused[place] = False
        rest = pa.array(np.flatnonzero(unused)[:max(0, REMEMBERED - len(words))])
        self.words, self.ids = (pa.concat_arrays([now, old.take(rest)]) for now, old in ((words, self.words), (ids, self.ids)))
        return ids

    def _learn(self, words: list[str]) -> None:
        """Encode new words: those of letters joined in long texts, whose ids are cut at the word ends."""
        found = [b""] * len(words)
        ascii_words, letters, rest = [], [], []
        for k, word in enumerate(words):
            (rest if not word.lower().isalpha() else ascii_words if word.isascii() and word.islower() else letters).append(k)
        for tokenizer, plain in ((self.bare, ascii_words), (self.tokenizer, letters)):
            for group in batched(plain, 1000):
                ids = encoded(tokenizer, [" ".join([words[k] for k in group])])[0]
                ends = np.flatnonzero(self.ends_word[ids]) + 1
                if len(ends) == len(group):
                    data, stops = ids.tobytes(), (4 * ends).tolist()
                    for k, a, b in zip(group, [0, *stops], stops):
                        found[k] = data[a:b]
                else:
                    rest += group
        for group in batched(rest, 1000):
            for k, ids in zip(group, encoded(self.tokenizer, [words[k] for k in group])):
                found[k] = ids.tobytes()
        self.words = pa.concat_arrays([self.words, pa.array(words, pa.large_string())])
        self.ids = pa.concat_arrays([self.ids, pa.array(found, pa.large_binary())])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, which later tasks find with the words it remembers."""
    return WordTokenizer(path)
