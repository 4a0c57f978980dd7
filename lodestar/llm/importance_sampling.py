"""Choose documents that read like good ones, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.llm.order import running_total
from lodestar.llm.text import BLANK, Texts, combine, pieces, row_key, span_hashes, texts_of
from lodestar.sources import read_table

#: Hashed n-gram buckets of each generative model, a power of two.
BUCKETS = 1 << 15
SEED = 23
#: Labelled documents that the target model learns from, at most; a random sample of them.
TARGETS = 20_000
#: One labelled document in so many is kept from the target model, to set the sample's size.
FOLDS = 5
#: How much worse it is to lose a share of the good documents than to keep as large a share of the bad.
LOSS = 10.0

_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every n-gram of a text.

    Tokens are runs of letters and digits, or runs of other signs. The n-grams are single
    tokens, pairs of neighbours, and pairs of shapes. A word's shape tells whether it is
    in capitals and whether it repeats the word before it or the one before that; a run
    of signs is its own shape.
    """
    word = _ALNUM[texts.data]
    a, b = texts.spans(word), texts.spans(~word & ~BLANK[texts.data])
    starts, ends, owner = (np.concatenate(x) for x in zip(a, b))
    order = np.argsort(starts, kind="stable")
    starts, ends, owner = starts[order], ends[order], owner[order]
    if not len(starts):
        return np.empty(0, np.int64), owner
    is_word = word[starts]
    token = span_hashes(texts.data, starts, ends)
    capitals = np.concatenate([[0], np.cumsum(_UPPER[texts.data])])
    shape = (2 * (capitals[ends] - capitals[starts]) > ends - starts).astype(np.uint64)
    for back, mark in ((1, 2), (2, 4)):
        same = np.zeros(len(token), bool)
        same[back:] = (token[back:] == token[:-back]) & (owner[back:] == owner[:-back])
        shape += np.uint64(mark) * same.astype(np.uint64)
    shape = np.where(is_word, shape, token)
    pair = owner[1:] == owner[:-1]
    found = [token, combine(token[:-1], token[1:])[pair], combine(~shape[:-1], shape[1:])[pair]]
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[:-1][pair], owner[:-1][pair]])


def train(docs: DataFrame, targets: np.ndarray) -> np.ndarray:
    """Log ratio of the target model to the raw model for every bucket.

    ``targets`` has the ids of documents that show what is wanted; the raw model counts all
    documents. Each task sends at most one number per bucket and
    model, and the driver gets as many in all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in pieces(batches, "text"):
            target = np.isin(batch.column("doc_id").fill_null(-1).to_numpy(), targets)
            bucket, owner = features(texts_of(batch.column("text")))
            total[0] += np.bincount(bucket, minlength=BUCKETS)
            total[1] += np.bincount(bucket[target[owner]], minlength=BUCKETS)
        kinds, buckets = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(buckets, pa.int32()), pa.array(total[kinds, buckets])], ["kind", "bucket", "n"])

    found = docs.select("doc_id", "text").mapInArrow(count, "kind int, bucket int, n long").groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones((2, BUCKETS))
    counts[found["kind"].to_numpy(), found["bucket"].to_numpy()] += found["n"].to_numpy()
    raw, target = np.log(counts / counts.sum(1, keepdims=True))
    return target - raw


def log_weights(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``log_weight``: how much likelier the target model makes the whole text."""
    kept = [c for c in docs.columns if c != "text"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            bucket, owner = features(texts_of(batch.column("text")))
            sums = np.bincount(owner, ratio[bucket], batch.num_rows)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sums)], [*kept, "log_weight"])

    schema = T.StructType([*docs.select(*kept).schema, T.StructField("log_weight", T.DoubleType())])
    return docs.select(*kept, "text").mapInArrow(weigh, schema)


def sample_size(weights: DataFrame) -> int:
    """How many documents to draw: those above the weight that best tells good from bad.

    ``weights`` has ``log_weight`` and ``good`` (null if not known). Shares
    of good documents lost count ``LOSS`` times. Weights are rounded to whole numbers within +-1000, so the counts that come
    to the driver are few. Without known documents of both kinds, all are drawn.
    """
    whole = F.greatest(F.least(F.round("log_weight"), F.lit(1000)), F.lit(-1000)).cast("int")
    rows = weights.groupBy(whole.alias("w")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    ).orderBy("w").collect()
    n, good, bad = (np.array([r[c] for r in rows], float) for c in ("n", "good", "bad"))
    if not len(rows) or not good.sum() or not bad.sum():
        return int(n.sum())
    lost = np.concatenate([[0], np.cumsum(good)[:-1]]) / good.sum()
    caught = np.concatenate([[0], np.cumsum(bad)[:-1]]) / bad.sum()
    return int(n[int(np.argmax(caught - LOSS * lost)):].sum())


def resample(docs: DataFrame, labels: DataFrame, seed: int = SEED, carried: tuple[str, ...] = ()) -> DataFrame:
    """Draw documents without replacement, each in proportion to its importance weight.

    The weight of a document is the ratio of two generative models of hashed n-grams: one
    of the documents with good quality in ``labels`` (``doc_id``, ``quality``, ``toxic``),
    one of all documents. Adding Gumbel noise to the log weights and taking the top k
    draws such a sample. The number k comes from labelled documents that the target model
    has not seen (one in five by id). The top k are found by a distributed sort.

    Returns ``doc_id``, the ``carried`` columns, ``log_weight``, ``key`` (with the noise) and ``kept``. A null or
    empty text has log weight 0. The noise depends on the id and the seed only, so reruns
    agree. Without labels both models are alike and all documents are kept.
    """
    known = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"), F.max("toxic").alias("toxic"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)) == 0
    wanted = known.where("good and coalesce(toxic, 0) = 0").where(~held).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(TARGETS)
    targets = np.array([r.doc_id for r in wanted.select("doc_id").collect() if r.doc_id is not None], np.int64)
    ratio = train(docs, targets) if len(targets) else np.zeros(BUCKETS)
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    weights = log_weights(docs.select("doc_id", "text", *carried), ratio).withColumn("key", F.col("log_weight") - F.log(-F.log(even)))
    ranked = running_total(weights, [F.col("key").desc(), "doc_id"], F.lit(1), "rank")
    size = sample_size(ranked.join(known.where(held).select("doc_id", "good"), "doc_id", "left"))
    return ranked.select("doc_id", *carried, "log_weight", "key", (F.col("rank") < size).alias("kept"))


def documents_like_good_ones(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that importance resampling draws; each row is judged by itself, whatever its id."""
    docs = docs.withColumn("_row", row_key("doc_id", "text"))
    kept = resample(docs, labels, carried=("_row",)).where("kept").select("_row").distinct()
    return docs.join(kept, "_row", "left_semi").drop("_row")


def document_resampling(spark: SparkSession, tables: str) -> DataFrame:
    """Importance weight and verdict of every document, learnt from the quality labels."""
    return resample(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
