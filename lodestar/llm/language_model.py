"""Score texts with a trigram language model learnt from the corpus itself.

The model is a trie over all training texts, cut into shards by context. Texts are handled
in blocks. A block asks each shard once for every distinct word, pair and triple it has, and
gives its training counts along; so frequent words cost a shard one entry per block, not one per
occurrence, and counting and scoring share a shuffle.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.succinct import EliasFano, Level, Quantiser, mapped
from lodestar.llm.text import combine, mix, pieces, span_hashes, texts_of
from lodestar.sources import read_table
from lodestar.sources.sinks import checkpoint_root

#: One document in so many is held out of training, by the checksum of its id.
FOLDS = 10
BLOCK_BYTES = 8_000_000
SHARD_TOKENS = 3_000_000
#: A context with more than about this share of all tokens is spread over the shards.
HOT_SHARE = 1 / 256
#: Part of its count that a known word gives up for unknown ones.
DISCOUNT = 0.5
#: Part of its count that each successor of a context gives up for what shorter contexts tell.
HELD_BACK = 0.75
#: Bits that tell the successors of a pair apart.
THIRD_BITS = 24
BEGIN, END = np.uint64(1), np.uint64(2)


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, their first bytes side by side, then their second ones, and so on."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def read_blocks(docs: DataFrame) -> DataFrame:
    """Texts as word numbers, a row for each block of documents."""

    def block(ids: list, sizes: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        words, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        common_first = np.argsort(-counts, kind="stable")
        words, counts, rank = words[common_first], counts[common_first], np.empty(len(words), np.uint32)
        rank[common_first] = np.arange(len(words))
        held = np.array([i is None or zlib.crc32(str(i).encode()) % FOLDS == 0 for i in ids])
        hot = counts >= len(tokens) * HOT_SHARE / 2
        return pa.RecordBatch.from_pylist([{
            "block": uuid.uuid4().hex, "doc_id": ids, "held_out": held.tolist(),
            "sizes": _pack(sizes), "words": _pack(words), "tokens": _pack(rank[tokens]),
            "n": len(tokens), "train_tokens": int(sizes[~held].sum()), "train_docs": int((~held).sum()),
            "hot": [{"word": w, "n": n} for w, n in zip(words[hot].view(np.int64).tolist(), counts[hot].tolist())],
        }], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held_bytes = [], [], 0
        for batch in pieces(batches, "text"):
            texts = texts_of(batch.column("text")).lowered()
            starts, ends, owner = texts.words()
            sizes = np.bincount(owner, minlength=len(texts)) + 1
            hashes = np.full(sizes.sum(), END)
            inner = np.ones(len(hashes), bool)
            inner[np.cumsum(sizes) - 1] = False
            hashes[inner] = span_hashes(texts.data, starts, ends)
            ids += batch.column("doc_id").to_pylist()
            parts.append((sizes, hashes))
            held_bytes += len(texts.data)
            if held_bytes >= BLOCK_BYTES:
                yield block(ids, *map(np.concatenate, zip(*parts)))
                ids, parts, held_bytes = [], [], 0
        if parts:
            yield block(ids, *map(np.concatenate, zip(*parts)))

    schema = pa.schema([
        ("block", pa.string()), ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.binary()),
        ("words", pa.binary()), ("tokens", pa.binary()), ("n", pa.int64()), ("train_tokens", pa.int64()), ("train_docs", pa.int64()),
        ("hot", pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))),
    ])
    return docs.select("doc_id", "text").mapInArrow(read, (
        "block string, doc_id array<long>, held_out array<boolean>, sizes binary, words binary, tokens binary, "
        "n long, train_tokens long, train_docs long, hot array<struct<word: long, n: long>>"))


@dataclass
class Requests:
    """What a block asks: entries (words and contexts) by shard, their successors, and those of each pair."""

    entries: np.ndarray  # hash of each entry, by shard
    counts: np.ndarray  # training count; 0 where the entry is only a context
    fanout: np.ndarray  # successors asked for below each entry
    successors: np.ndarray
    pair_counts: np.ndarray
    third_fanout: np.ndarray  # successors asked for below each pair
    thirds: np.ndarray
    third_counts: np.ndarray
    bounds: list[np.ndarray]  # of entries, pairs and triples, by shard
    home: np.ndarray  # entry of each word
    token_pair: np.ndarray  # place of each token's pair among those asked for
    inner: np.ndarray  # tokens that are not the first of their text
    inner_triple: np.ndarray  # triple of each of them
    before: np.ndarray  # word before each token; the number of words at the start of a text
    sizes: np.ndarray
    tokens: np.ndarray


def requests(row: dict, shards: int, hot: np.ndarray) -> Requests:
    """Sort a block's words and pairs by the shards that answer them; the same on every call."""
    words, tokens = _unpack(row["words"], np.uint64), _unpack(row["tokens"], np.uint32).astype(np.int64)
    sizes = _unpack(row["sizes"], np.int64)
    n = len(words)
    train = np.repeat(~np.array(row["held_out"], bool), sizes)
    before = np.concatenate([[n], tokens[:-1]])
    before[np.cumsum(sizes)[:-1]] = n
    pairs, token_pair = np.unique(before * n + tokens, return_inverse=True)
    context, successor = np.divmod(pairs, n)
    known = np.append(words, BEGIN)
    shard = (mix(known ^ np.uint64(5)) % np.uint64(shards)).astype(np.int64)
    spread = np.isin(known, hot) | (known == BEGIN)
    pair_shard = shard[context]
    moved = spread[context]
    pair_shard[moved] = (combine(known[context[moved]], words[successor[moved]]) % np.uint64(shards)).astype(np.int64)
    home = shard[:n] * (n + 1) + np.arange(n)
    wanted = pair_shard * (n + 1) + context
    entries = np.unique(np.concatenate([home, wanted[moved]]))
    home, at = np.searchsorted(entries, home), np.searchsorted(entries, wanted)
    counts = np.zeros(len(entries), np.uint32)
    counts[home] = np.bincount(tokens[train], minlength=n)
    fanout = np.bincount(at, minlength=len(entries))
    order, place = np.argsort(at, kind="stable"), np.empty(len(pairs), np.int64)
    place[order] = np.arange(len(pairs))
    token_pair = place[token_pair]
    inner = np.flatnonzero(before != n)
    triples, inner_triple = np.unique(token_pair[inner - 1] * n + tokens[inner], return_inverse=True)
    third_fanout = np.bincount(triples // n, minlength=len(pairs))
    entry_bounds = np.searchsorted(entries, np.arange(shards + 1) * (n + 1))
    pair_bounds = np.concatenate([[0], np.cumsum(fanout)])[entry_bounds]
    return Requests(
        known[entries % (n + 1)], counts, fanout.astype(np.uint32),
        words[successor[order]].astype(np.uint32), np.bincount(token_pair[train], minlength=len(pairs)).astype(np.uint32),
        third_fanout.astype(np.uint32), (words[triples % n] & np.uint64((1 << THIRD_BITS) - 1)).astype(np.uint32),
        np.bincount(inner_triple[train[inner]], minlength=len(triples)).astype(np.uint32),
        [entry_bounds, pair_bounds, np.concatenate([[0], np.cumsum(third_fanout)])[pair_bounds]],
        home, token_pair, inner, inner_triple, before, sizes, tokens)


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with a training count, their sums, and the place of each given key (-1: none)."""
    seen, place = counts > 0, np.full(len(keys), -1)
    distinct, place[seen] = np.unique(keys[seen], return_inverse=True)
    return distinct, np.bincount(place[seen], counts[seen], len(distinct)), place


def answer(rows: list[dict], total: int, hot: np.ndarray) -> Iterator[dict]:
    """Add up the training counts that all blocks sent to a shard, build its trie and look up every request.

    The trie has levels of words, pairs and triples. Pairs carry their share of all tokens, as a
    frequent context is spread over shards; triples their probability after their pair."""
    asked = [{k: _unpack(r[k], kind) for k, kind in KINDS.items()} for r in rows]
    every = {k: np.concatenate([a[k] for a in asked]) for k in KINDS}
    words, entry = np.unique(every["entries"], return_inverse=True)
    counts = np.bincount(entry, every["counts"], len(words))
    pairs, pair_counts, place = _add_up((np.repeat(entry, every["fanout"]).astype(np.uint64) << np.uint64(32)) | every["successors"], every["pair_counts"])
    # A triple seen in training has a pair seen there.
    triples, triple_counts, _ = _add_up((np.repeat(place, every["third_fanout"]) << THIRD_BITS) | every["thirds"], every["third_counts"])
    del every, entry, place
    word_codes, codes = quantisers(total)
    index, shares = EliasFano(words), mapped(word_codes.encode(np.maximum(counts - DISCOUNT, 0) / total))
    second = Level((pairs >> np.uint64(32)).astype(np.int64), pairs & np.uint64(0xFFFFFFFF), len(words), codes.encode((pair_counts - HELD_BACK) / total))
    context = triples >> THIRD_BITS
    third = Level(context, (triples & ((1 << THIRD_BITS) - 1)).astype(np.uint64), len(pairs), codes.encode((triple_counts - HELD_BACK) / pair_counts[context]))
    backs = mapped(codes.encode(HELD_BACK * third.fanout / pair_counts))
    spread = np.isin(words, np.append(hot, BEGIN))
    fans = [{"word": w, "n": n} for w, n in zip(words[spread].view(np.int64).tolist(), second.fanout[spread].tolist())]
    for k, (row, ask) in enumerate(zip(rows, asked)):
        rank, _ = index.successor(ask["entries"])
        pair, found = second.find(rank, ask["fanout"], ask["successors"])
        pair_backs, below = np.zeros(len(pair), np.uint8), np.repeat(found, ask["third_fanout"])
        pair_backs[found] = backs[pair[found]]
        triple_shares = np.zeros(len(below), np.uint8)
        triple_shares[below] = third.codes_of(*third.find(pair[found], ask["third_fanout"][found], ask["thirds"][below]))
        yield {"block": row["block"], "shard": row["shard"], "counts": _pack(counts[rank].astype(np.uint32)), "shares": _pack(shares[rank]),
               "fanout": _pack(second.fanout[rank].astype(np.uint32)), "pair_shares": _pack(second.codes_of(pair, found)), "pair_backs": _pack(pair_backs),
               "triple_shares": _pack(triple_shares), "distinct": 0 if k else int((counts > 0).sum()), "fans": [] if k else fans}


KINDS = {"entries": np.uint64, "counts": np.uint32, "fanout": np.uint32, "successors": np.uint32, "pair_counts": np.uint32,
         "third_fanout": np.uint32, "thirds": np.uint32, "third_counts": np.uint32}
ANSWERS = {"counts": np.uint32, "shares": np.uint16, "fanout": np.uint32, "pair_shares": np.uint8, "pair_backs": np.uint8, "triple_shares": np.uint8}
ANSWER_SCHEMA = pa.schema([
    ("block", pa.string()), ("shard", pa.int64()), *[(k, pa.binary()) for k in ANSWERS], ("distinct", pa.int64()),
    ("fans", pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())])))])


def quantisers(total: int) -> tuple[Quantiser, Quantiser]:
    """For a model of ``total`` tokens: fine steps for words, coarse ones for successors."""
    return Quantiser((1 - DISCOUNT) / total, np.uint16), Quantiser((1 - HELD_BACK) / total, np.uint8)


def _settle(df: DataFrame) -> DataFrame:
    """Checkpoint, and remove the shuffle files that led there: nothing reads them again."""
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup)
    conf.set(cleanup, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        conf.set(cleanup, before)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under a trigram model of the corpus.

    A text is lower-cased (A-Z), cut into words and closed by an end token; a null text has
    the end token alone. Documents whose id's checksum leaves no remainder mod 10 (or that
    have no id) are held out of training. A word's chance after the two before it is its count
    there less a discount; what the discounts free is dealt out by its chance after the one
    word before it, and that in turn by its share of all tokens. Words never seen in training
    share what known words give up. The model keeps every pair and triple of the corpus.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with 0.1 added to each count) and ``score``.
    """
    checkpoint_root(docs.sparkSession)
    blocks = read_blocks(docs).checkpoint()
    n, total, train_docs = (int(x or 0) for x in blocks.agg(F.sum("n"), F.sum("train_tokens"), F.sum("train_docs")).first())
    shards, total = max(1, -(-n // SHARD_TOKENS)), max(total, 1)
    hot = blocks.select(F.explode("hot").alias("hot")).groupBy("hot.word").agg(F.sum("hot.n").alias("n")).where(F.col("n") >= n * HOT_SHARE / 4)
    hot = np.array([r.word for r in hot.collect()], np.int64).view(np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                r = requests(row, shards, hot)
                parts = [[r.entries, r.counts, r.fanout], [r.successors, r.pair_counts, r.third_fanout], [r.thirds, r.third_counts]]
                for shard in np.flatnonzero(np.diff(r.bounds[0])).tolist():
                    cut = [_pack(x[at[shard]:at[shard + 1]]) for at, level in zip(r.bounds, parts) for x in level]
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (row["block"], shard, *cut)], ["block", "shard", *KINDS])

    def reply(key, rows):
        return pa.Table.from_pylist(list(answer(rows.to_pylist(), total, hot)), ANSWER_SCHEMA)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_codes, codes = quantisers(total)
        for batch in batches:
            for row in batch.to_pylist():
                r, answers = requests(row, shards, hot), sorted(row["answers"], key=lambda a: a["shard"])
                got = {k: np.concatenate([_unpack(a[k], kind) for a in answers]) for k, kind in ANSWERS.items()}
                count, share, fanout = got["counts"][r.home].astype(float), word_codes.decode(got["shares"][r.home]), got["fanout"][r.home].astype(float)
                known = count[r.tokens] > 0
                # Successors of the contexts that are spread over the shards.
                words = np.append(_unpack(row["words"], np.uint64), BEGIN)
                uses, fanout = np.append(count, train_docs), np.append(fanout, 0)
                for at in np.flatnonzero(np.isin(words, spread)):
                    fanout[at] = fans[int(words[at])]
                back = np.where(uses > 0, HELD_BACK * fanout / np.maximum(uses, 1), 1)
                # The share of unknown words is the same for all and joins the sum at the end.
                chance = codes.decode(got["pair_shares"])[r.token_pair] * total / np.maximum(uses, 1)[r.before]
                chance += back[r.before] * np.where(known, share[r.tokens], 1)
                pair_back = np.where(got["pair_backs"] > 0, codes.decode(got["pair_backs"]), 1)
                chance[r.inner] = codes.decode(got["triple_shares"])[r.inner_triple] + pair_back[r.token_pair[r.inner - 1]] * chance[r.inner]
                logs = np.log10(chance)
                first = np.cumsum(r.sizes) - r.sizes
                sums = [np.add.reduceat(x, first) for x in (known.astype(np.int64), np.log10(count + 0.1)[r.tokens], logs)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_id"], pa.int64()), pa.array(row["held_out"]), pa.array(r.sizes), *map(pa.array, sums)], ["doc_id", "held_out", "n_tokens", "n_known", "base", "model"])

    kinds = ", ".join(f"{k} binary" for k in KINDS)
    asked = blocks.select("block", "held_out", "sizes", "words", "tokens").mapInArrow(ask, f"block string, shard long, {kinds}")
    answers = _settle(asked.groupBy("shard").applyInArrow(
        reply, f"block string, shard long, {', '.join(f'{k} binary' for k in ANSWERS)}, distinct long, fans array<struct<word: long, n: long>>"))
    # No more words than HOT_SHARE allows.
    fans = {r.word % 2**64: r.n for r in answers.select(F.inline("fans")).groupBy("word").agg(F.sum("n").alias("n")).collect()}
    spread = np.array(list(fans), np.uint64)
    distinct = int(answers.agg(F.sum("distinct")).first()[0] or 0)
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("shard", *ANSWERS)).alias("answers"))
    scored = blocks.select("block", "doc_id", "held_out", "sizes", "words", "tokens").join(gathered, "block").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double")
    unknown = float(np.log10(max(DISCOUNT * distinct, DISCOUNT) / total))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + 0.1 * (distinct + 1)))).alias("base_score"),
        (F.col("model") + (F.col("n_tokens") - F.col("n_known")) * unknown).alias("score"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with the model learnt from nine tenths of them."""
    return score_texts(read_table(spark, tables, "documents"))
