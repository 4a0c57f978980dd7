"""Accept or reject pages by their addresses: listed rules first, then character language models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.text import pieces
from lodestar.sources import read_table
from lodestar.sources.sinks import checkpoint_root

#: Host and path that a rule covers, with the host's subdomains; the longest rule that fits wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Longest context in characters.
ORDER = 5
#: Weight of the shorter context's prediction against the counts of the longer one.
BACKOFF = 4.0
#: Addresses that are scored together, and bytes of them that are handled at once.
BLOCK, PIECE_BYTES = 10_000, 500_000
FOLDS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``host``, ``path`` and the longest fitting ``rule`` (else null) to rows with ``url``."""
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)
    pages = pages.withColumns({"host": host, "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)})
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, path = rule.partition("/")
        on_host = (F.col("host") == name) | F.col("host").endswith("." + name)
        fits.append(F.when(on_host & F.col("path").startswith(slash + path), F.lit(rule)))
    return pages.withColumn("rule", F.coalesce(*fits))


def grams_of(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every character of every address, the n-grams that end with it.

    A character is a byte of UTF-8; the start and the end of an address are two bytes that
    UTF-8 never has. Returns a table with a row for each length from 0 to ``ORDER`` + 1,
    the address of each column, and which columns begin an address. An n-gram is its length
    and its bytes in one number, so different ones never meet.
    """
    pad = b"\xfe" * ORDER
    texts = [pad + (u or "").encode() + b"\xff" for u in urls]
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(urls)), sizes)
    places = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(places >= ORDER)
    gram, grams = np.zeros(len(at), np.int64), [np.zeros(len(at), np.int64)]
    for k in range(ORDER + 1):
        gram = gram | data[at - k] << 8 * k
        grams.append(gram | (k + 1) << 8 * (ORDER + 1))
    return np.array(grams), owner[at], places[at] == ORDER


def gram_counts(pages: DataFrame) -> DataFrame:
    """How often accepted and rejected addresses have each n-gram, for every block that has it too.

    ``pages`` has ``block``, ``url`` and ``accepted``, which is null for addresses that teach
    nothing. A block sends each of its n-grams about once, however common it is. N-grams that no
    teaching address has are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "url", PIECE_BYTES):
            blocks, block = np.unique(batch.column("block").to_numpy(), return_inverse=True)
            accepted = np.array([-1 if a is None else int(a) for a in batch.column("accepted").to_pylist()])
            for k, name in enumerate(blocks):
                inside = np.flatnonzero(block == k)
                grams, owner, _ = grams_of(batch.column("url").take(pa.array(inside)).to_pylist())
                found, place = np.unique(grams, return_inverse=True)
                place, kind = place.reshape(grams.shape), accepted[inside][owner]
                n = [np.bincount(place[:, kind == x].reshape(-1), minlength=len(found)) for x in (1, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), name)), pa.array(found), *map(pa.array, n)], ["block", "gram", "good", "bad"])

    counts = pages.select("block", "url", "accepted").mapInArrow(count, "block long, gram long, good long, bad long")
    everywhere = Window.partitionBy("gram")
    return counts.withColumns({c: F.sum(c).over(everywhere) for c in ("good", "bad")}).where("good + bad > 0")


def log_ratio(urls: list[str | None], known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean log ratio per character of the accepted to the rejected model's probability.

    ``known`` has n-grams in ascending order and ``counts`` a row for each model with their counts.
    """
    grams, owner, first = grams_of(urls)
    place = np.minimum(np.searchsorted(known, grams), max(0, len(known) - 1))
    seen = known[place] == grams if len(known) else np.zeros(grams.shape, bool)
    logs = []
    for row in counts:
        n = np.where(seen, row[place], 0) if len(known) else np.zeros(grams.shape)
        # A context is the n-gram that ends one character earlier. At the start of an address that
        # is the end of another one, and there are as many ends as starts.
        before = np.roll(n, 1, axis=1)
        chance = np.full(len(owner), 1 / 256)
        for k in range(ORDER + 1):
            context = np.where(first, before[1], before[k]) if k else n[0]
            chance = (n[k + 1] + BACKOFF * chance) / (context + BACKOFF)
        logs.append(np.log(chance))
    return np.bincount(owner, logs[0] - logs[1], len(urls)) / np.bincount(owner, minlength=len(urls))


def score_urls(pages: DataFrame) -> DataFrame:
    """Add ``score`` to rows with ``url`` and ``accepted``: the models' log ratio.

    The models hold every n-gram of all addresses that teach, so they grow with the input and
    stay spread over the cluster. Each block of addresses gets the counts of its own n-grams.
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.withColumn("block", F.floor(F.monotonically_increasing_id() / BLOCK)).checkpoint()

    def score(rows, counts):
        known, place = np.unique(counts.column("gram").to_numpy(), return_index=True)
        counts = np.array([counts.column(c).to_numpy()[place] for c in ("good", "bad")])
        scores = [log_ratio(b.column("url").to_pylist(), known, counts) for b in pieces(rows.to_batches(), "url", PIECE_BYTES)]
        return rows.append_column("score", pa.array(np.concatenate([*scores, np.empty(0)])))

    blocks = pages.groupBy("block").cogroup(gram_counts(pages).groupBy("block"))
    return blocks.applyInArrow(score, pages.withColumn("score", F.lit(0.0)).schema).drop("block")


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """A ``verdict`` (allow or block) for every page address.

    Addresses that a rule covers get its verdict, and teach two variable-order Markov
    models what accepted and rejected addresses look like. All others are judged by the
    models' length-normalised log-likelihood difference, ``score``. The bound is set where
    held-out ruled addresses (one fold in five by page id) are told apart best, each
    kind counting half, midway to the next lower score. Without examples of both kinds, what no rule covers is allowed. A
    null address, or one without ``://``, has an empty host and path and is judged like
    any other text.
    """
    judged = split_urls(pages.select("page_id", "url"), rules)
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    held = F.pmod(F.xxhash64("page_id"), F.lit(FOLDS)) == 0
    scored = score_urls(judged.withColumn("accepted", F.when(~held, verdict == "allow"))).drop("url").checkpoint()

    ruled = scored.where("rule is not null").select((verdict == "allow").alias("accepted"), F.when(held, F.round("score", 2)).alias("score"))
    rows = ruled.groupBy("score", "accepted").count().collect()
    taught, tested = {r.accepted for r in rows if r.score is None}, [r for r in rows if r.score is not None]
    allow = F.lit(True)
    kinds = {kind: sum(r["count"] for r in tested if r.accepted == kind) for kind in (True, False)}
    if all(kinds.values()) and len(taught) == 2:
        bounds = sorted({r.score for r in tested})
        kept = [sum((1 if r.accepted else -1) * r["count"] / kinds[r.accepted] for r in tested if r.score >= b) for b in bounds]
        best = int(np.argmax(kept))
        allow = F.col("score") >= (bounds[best] + bounds[max(0, best - 1)]) / 2
    result = scored.withColumn("verdict", F.coalesce(verdict, F.when(allow, "allow").otherwise("block")))
    return result.select("page_id", "host", "path", "rule", "verdict", "score")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the address of every page."""
    return filter_urls(read_table(spark, tables, "pages"))
