"""Identify the language of documents by weighing several kinds of evidence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.text import LOWER, Texts, pieces, row_key, texts_of
from lodestar.sources import read_table

LANGUAGES = ("en", "de", "fr", "es")
#: Buckets of letter trigrams, a power of two.
BUCKETS = 1 << 14
#: Trigrams overlap, so each letter is seen three times; this weighs them down.
TEXT_WEIGHT = 1 / 3
#: Documents that the wider level's shares count for in a host's prior.
PRIOR_WEIGHT = 20.0
#: A document stays if its best language has at least this probability.
LEAST_PROBABILITY = 0.5

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every letter trigram; what is no letter counts as a blank."""
    data = np.where(_LETTER[LOWER[texts.data]], LOWER[texts.data], 32).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b, c = data[:-2], data[1:-1], data[2:]
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    kept = (owner[:-2] == owner[2:]) & ((a != 32) | (b != 32)) & ((b != 32) | (c != 32))
    code = (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77) + c * np.uint32(0xC2B2AE3D)) >> np.uint32(18)
    return code[kept].astype(np.int64), owner[:-2][kept]


def train_text_model(docs: DataFrame, languages=LANGUAGES) -> np.ndarray:
    """Log probability of each trigram bucket by language, from all documents that declare one.

    The last row is for text in none of them: all buckets alike.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in pieces(batches, "text"):
            known = np.array([languages.index(x) if x in languages else -1 for x in batch.column("lang").to_pylist()], np.int64)
            code, owner = trigrams(texts_of(batch.column("text")))
            chosen = known[owner] >= 0
            total += np.bincount((known[owner] * BUCKETS + code)[chosen], minlength=total.size).reshape(total.shape)
        rows, buckets = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(buckets, pa.int32()), pa.array(total[rows, buckets])], ["language", "bucket", "n"])

    found = docs.select("text", "lang").mapInArrow(count, "language int, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages) + 1, BUCKETS), 0.5)
    counts[found["language"].to_numpy(), found["bucket"].to_numpy()] += found["n"].to_numpy()
    return np.log(counts / counts.sum(1, keepdims=True))


def text_likelihoods(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``likelihoods``, a log likelihood per model row, and its ``letters`` (trigrams)."""
    kept = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            code, owner = trigrams(texts_of(batch.column("text")))
            sums = [np.bincount(owner, row[code], batch.num_rows) * TEXT_WEIGHT for row in model]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(np.array(sums).T.reshape(-1)), len(model)).cast(pa.list_(pa.float64()))
            letters = pa.array(np.bincount(owner, minlength=batch.num_rows), pa.int64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), lists, letters], [*kept, "likelihoods", "letters"])

    schema = docs.select(*kept, F.array(F.lit(0.0)).alias("likelihoods"), F.lit(0).cast("long").alias("letters")).schema
    return docs.select(*kept, "text").mapInArrow(score, schema)


def _shares(counts: list[Column], wider: list[Column], weight: float = PRIOR_WEIGHT) -> list[Column]:
    """Shares of the counts, drawn towards the wider level's shares."""
    total = sum(counts, F.lit(0.0))
    return [(n + weight * share) / (total + weight) for n, share in zip(counts, wider)]


def identify_languages(docs: DataFrame, origins: DataFrame, languages=LANGUAGES, least: float = LEAST_PROBABILITY, carried: tuple[str, ...] = ()) -> DataFrame:
    """The most probable language of each document, by Bayes' rule over four kinds of evidence.

    ``docs`` has ``doc_id``, ``text``, ``lang`` (declared with the document) and
    ``source``, which stands for the host where ``origins`` has none. ``origins`` has at
    most one row per ``doc_id``, with ``markup`` (the language declared in its page) and
    ``host``. All may be null. The evidence:

    * the text: letter trigrams under each language's model, or under none of them;
    * the languages declared: how often documents in a language declare this one;
    * the suffix of the address: how often documents in a language have it;
    * the host: shares of languages on it, smoothed by those of its domain, which are
      smoothed by those of all documents.

    The last three are counts, grouped over all documents, of the language that the text
    alone suggests. Returns ``doc_id``, the ``carried`` columns, ``language`` (null if none fits),
    ``probability`` and ``kept``. A document is not kept if no language reaches ``least``, or if it has no
    letters (null and empty texts included).
    """
    names = [*languages, "other"]
    scored = text_likelihoods(docs.select("doc_id", "text", "lang", "source", *carried), train_text_model(docs, languages))
    scored = scored.join(origins.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left").checkpoint()
    best = F.array_position("likelihoods", F.array_max("likelihoods")).cast("int") - 1
    host = F.coalesce("host", "source", F.lit(""))
    scored = scored.withColumns({"guess": best, "host": host})
    for name in ("lang", "markup"):
        scored = scored.withColumn(name, F.when(F.col(name).isin(*languages), F.col(name)).when(F.col(name).isNotNull(), "other"))
    certain = scored.where("letters > 0")
    each = [F.sum((F.col("guess") == k).cast("double")).alias(f"n{k}") for k in range(len(names))]

    def declared(column: str) -> Column:
        """Log chance of the declared language under each language; nothing declared tells nothing."""
        rows = {r[column]: r for r in certain.where(F.col(column).isNotNull()).groupBy(column).agg(*each).collect()}
        totals = [sum(r[f"n{k}"] for r in rows.values()) + len(names) for k in range(len(names))]
        logs = F.array(*[F.lit(0.0)] * len(names))
        for name in names:
            n = [rows[name][f"n{k}"] if name in rows else 0 for k in range(len(names))]
            logs = F.when(F.col(column) == name, F.array(*[F.lit(float(np.log((x + 1) / t))) for x, t in zip(n, totals)])).otherwise(logs)
        return logs

    hosts = certain.groupBy("host").agg(*each)
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1)).checkpoint()
    sums = [F.sum(f"n{k}") for k in range(len(names))]
    everywhere = [(n or 0) + 1 for n in hosts.agg(*sums).first()]
    overall = [F.lit(n / sum(everywhere)) for n in everywhere]
    domains = hosts.groupBy("domain").agg(F.array(*_shares(sums, overall)).alias("in_domain"))
    chance = [(s + 1) / F.lit(n + PRIOR_WEIGHT) for s, n in zip(sums, everywhere)]
    suffixes = hosts.groupBy("suffix").agg(F.array(*map(F.log, chance)).alias("of_suffix"))
    hosts = hosts.join(domains, "domain").join(suffixes, "suffix")
    counts = [F.col(f"n{k}") for k in range(len(names))]
    prior = _shares(counts, [F.col("in_domain")[k] for k in range(len(names))])
    hosts = hosts.select("host", F.array(*[F.log(p) + F.col("of_suffix")[k] for k, p in enumerate(prior)]).alias("prior"))

    joined = scored.join(hosts, "host", "left").withColumns({"by_lang": declared("lang"), "by_markup": declared("markup")})
    parts = ["likelihoods", "by_lang", "by_markup", "prior"]
    logs = F.array(*[sum((F.coalesce(F.col(p)[k], F.lit(0.0)) for p in parts), F.lit(0.0)) for k in range(len(names))])
    joined = joined.withColumn("logs", logs).withColumn("top", F.array_max("logs"))
    total = F.aggregate("logs", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    name = F.element_at(F.array(*[F.lit(x) for x in languages], F.lit(None)), F.array_position("logs", F.col("top")).cast("int"))
    result = joined.select("doc_id", *carried, F.when(F.col("letters") > 0, name).alias("language"), (1 / total).alias("probability"))
    return result.withColumn("kept", F.col("language").isNotNull() & (F.col("probability") >= least))


def page_origins(pages: DataFrame) -> DataFrame:
    """``markup`` and ``host`` of the page that each document was taken from.

    A page's address ends in the number of its document. Of several pages the first by
    id counts.
    """
    number = F.expr(r"try_cast(regexp_extract(url, '://[^?#]*/([0-9]+)(\\.[a-z]+)?/?([?#]|$)', 1) as long)")
    markup = F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1)), F.lit(""))
    host = F.lower(F.regexp_extract("url", "://([^/:?#]*)", 1))
    found = pages.select(number.alias("doc_id"), F.struct("page_id", markup.alias("markup"), host.alias("host")).alias("page"))
    found = found.where("doc_id is not null").groupBy("doc_id").agg(F.min("page").alias("page"))
    return found.select("doc_id", "page.markup", "page.host")


def documents_in_known_languages(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """The documents whose language is one of the known ones; each row is judged by itself, whatever its id."""
    docs = docs.withColumn("_row", row_key("doc_id", "text", "lang", "source"))
    kept = identify_languages(docs, page_origins(pages), carried=("_row",)).where("kept").select("_row").distinct()
    return docs.join(kept, "_row", "left_semi").drop("_row")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language, probability and verdict of every document, with evidence from the pages."""
    return identify_languages(read_table(spark, tables, "documents"), page_origins(read_table(spark, tables, "pages")))
