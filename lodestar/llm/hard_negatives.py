"""Hard negatives for contrastive training, ranked by exact integer scores.

Scores are inner products of whole numbers. They are computed with single-precision matrix
products, which are fast, yet come out exact: the vectors are reduced modulo several small
primes, whose products never leave the range that single precision holds exactly, and the
Chinese remainder theorem puts the true score together again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.sources.sinks import checkpoint_root

SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative's score, in percent of the positive's.
LOW, HIGH = 80, 100
#: Vector components that one task holds of either side, at most, and below which splitting does not pay.
LARGEST, SMALLEST = 1 << 22, 1 << 17
#: Columns multiplied at once. Fewer columns allow larger primes.
WIDTH = 4096
#: Scores that are looked at together.
TILE = 1 << 21
#: Squared length up to which a hundred times any score fits a 64-bit integer.
LONGEST = 2.0**56


def primes_for(width: int, bound: float) -> list[int]:
    """Odd primes that keep sums of ``width`` products exact and tell scores up to ``bound`` apart."""
    half = int(np.sqrt((2**24 - 1) / max(width, 1)))
    chosen, product = [], 1
    for p in range(min(2 * half + 1, 2047), 2, -2):
        if product > 4 * bound:
            break
        if all(p % q for q in range(3, int(p**0.5) + 1, 2)):
            chosen.append(p)
            product *= p
    return chosen


def centred(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders of whole numbers in single precision, between -p/2 and p/2."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


class Residues:
    """Whole-number vectors modulo each prime, ready for single-precision products."""

    def __init__(self, vectors: np.ndarray, primes: list[int]):
        self.primes = primes
        self.parts = [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]

    def scores(self, others: Residues, rows: slice) -> np.ndarray:
        """Exact inner products of ``rows`` of these vectors with all ``others``."""
        digits: list[np.ndarray] = []
        bases: list[int] = []
        for p, a, b in zip(self.primes, self.parts, others.parts):
            left = np.zeros((len(a[rows]), len(b)), np.float32)
            for at in range(0, a.shape[1], WIDTH):
                left += centred(a[rows, at: at + WIDTH] @ b[:, at: at + WIDTH].T, p)
            # The next digit in the mixed base p1, p1 * p2, ... is what the digits so far leave over.
            for digit, base in zip(digits, bases):
                left -= digit * np.float32(base % p)
            left = centred(left, p)
            if bases:
                left = centred(left * np.float32(pow(bases[-1] * self.primes[len(bases) - 1], -1, p)), p)
            bases.append(bases[-1] * self.primes[len(bases) - 1] if bases else 1)
            digits.append(left)
        total = digits[0].astype(np.int64)
        for digit, base in zip(digits[1:], bases[1:]):
            total += digit.astype(np.int64) * base
        return total


def score_tiles(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of all anchors with all rows, some anchors at a time."""
    if not len(anchors) or not len(rows):
        return
    length = [np.sqrt(np.square(x.astype(float)).sum(1).max()) for x in (anchors, rows)]
    primes = primes_for(min(anchors.shape[1], WIDTH), max(1.0, length[0] * length[1]))
    left, right = Residues(anchors, primes), Residues(rows, primes)
    step = max(1, TILE // len(rows))
    for at in range(0, len(anchors), step):
        part = slice(at, min(at + step, len(anchors)))
        yield part, left.scores(right, part)


def _whole(table: pa.Table, dims: int, scale: int) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * values.astype(float)).astype(np.int64).reshape(len(table), dims)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH) -> DataFrame:
    """For each anchor and each of its closest positives, the best-scored negatives in a window below it.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` chooses anchors among
    them. Components are scaled and rounded down; the score of two vectors is their inner
    product. An anchor's positives are the ``positives`` other rows of its label with the
    highest scores, ties by smaller id. For each positive come the first ``negatives`` rows
    of other labels whose score lies between ``low`` and ``high`` percent of the positive's.

    All anchors meet all rows, in blocks of bounded size; a task returns only what can
    be among the first. Rows with a null id, label or vector, with a null or non-finite
    component, or with scores beyond 64-bit integers take no part. Of rows with one id, the
    one with the greatest label, then vector, counts. Vectors of different lengths don't meet.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; nothing for a positive without such negatives.
    """
    checkpoint_root(vectors.sparkSession)
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (squares < LONGEST / scale**2))
    rows = rows.groupBy("vec_id").agg(F.max(F.struct("label", "embedding", "anchor")).alias("row"))
    rows = rows.select("vec_id", "row.*", F.size("row.embedding").alias("dims")).checkpoint()
    n, n_anchors, values, anchor_values = rows.agg(
        F.count("*"), F.count_if("anchor"), F.sum("dims"), F.sum(F.when(F.col("anchor"), F.col("dims")))).first()
    # More groups of rows mean more copies of the anchors: no more of them than there are rows, unless memory asks for it.
    groups = max(-(-(values or 0) // LARGEST), min(-(-(values or 0) // SMALLEST), n // max(n_anchors, 1)), 1)
    chunks = max(-(-(anchor_values or 0) // LARGEST), 1)

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(count)), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def meet(anchors: DataFrame, task, schema: str) -> DataFrame:
        """Run ``task`` on every group of rows with every chunk of anchors."""
        keys = ["dims", "group", "chunk"]
        left = rows.select("vec_id", "label", "embedding", "dims", part(groups).alias("group"), every(chunks).alias("chunk"))
        right = anchors.withColumn("chunk", part(chunks)).withColumn("group", every(groups))
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(task, schema)

    def first(found: DataFrame, by: list[str], score: str, row: str, count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.col(score).desc(), row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def find_positives(key, some: pa.Table, anchors: pa.Table) -> pa.Table:
        some = some.sort_by("vec_id")
        row_id, row_label = some["vec_id"].to_numpy(), some["label"].to_numpy()
        anchor_id, anchor_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        none, found = np.iinfo(np.int64).min, [np.empty((0, 3), np.int64)]
        for at, scores in score_tiles(_whole(anchors, key[0].as_py(), scale), _whole(some, key[0].as_py(), scale)):
            scores[(anchor_label[at, None] != row_label) | (anchor_id[at, None] == row_id)] = none
            each = np.arange(len(scores))
            for _ in range(min(positives, len(some))):
                best = scores.argmax(1)  # the first of equals has the smallest id
                score = scores[each, best]
                found.append(np.stack([anchor_id[at], row_id[best], score], 1)[score > none])
                scores[each, best] = none
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found).T.copy())))

    def find_negatives(key, some: pa.Table, anchors: pa.Table) -> pa.Table:
        some = some.sort_by("vec_id")
        row_id, row_label = some["vec_id"].to_numpy(), some["label"].to_numpy()
        anchor_id, anchor_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        chosen = anchors["positives"].to_pylist()
        found = [np.empty((0, 5), np.int64)]
        for at, scores in score_tiles(_whole(anchors, key[0].as_py(), scale), _whole(some, key[0].as_py(), scale)):
            known = [[(p["score"], p["id"]) for p in c] for c in chosen[at]]
            wanted = np.array([c + c[-1:] * (positives - len(c)) for c in known], np.int64)  # anchor, positive, (score, id)
            least, most = (low * wanted[:, :, :1]).min(1), (high * wanted[:, :, :1]).max(1)
            a, b = np.nonzero((anchor_label[at, None] != row_label) & (100 * scores >= least) & (100 * scores <= most))
            score = scores[a, b]
            order = np.lexsort((b, -score, a))
            a, b, score = a[order], b[order], score[order]
            for k in range(positives):
                have = np.array([len(c) > k for c in known])
                close = have[a] & (low * wanted[a, k, 0] <= 100 * score) & (100 * score <= high * wanted[a, k, 0])
                i, j, s = a[close], b[close], score[close]
                best = np.arange(len(i)) - np.searchsorted(i, i) < negatives
                i, j, s = i[best], j[best], s[best]
                found.append(np.stack([anchor_id[at][i], wanted[i, k, 1], row_id[j], wanted[i, k, 0], s], 1))
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        return pa.table(dict(zip(names, np.concatenate(found).T.copy())))

    anchors = rows.where("anchor").select("vec_id", "label", "embedding", "dims")
    near = first(meet(anchors, find_positives, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_score").alias("score"), F.col("positive_id").alias("id"))).alias("positives"))
    anchors = anchors.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id").checkpoint()
    found = meet(anchors, find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    ranked = first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
