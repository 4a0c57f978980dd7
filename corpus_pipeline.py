"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables), where ``tables`` is the folder of the
input tables. It returns the documents that go on, with their columns; the last returns
the packed pieces.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm.importance_sampling import documents_like_good_ones
from lodestar.llm.language_id import documents_in_known_languages
from lodestar.llm.packing import VOCABULARY, packed_documents
from lodestar.llm.simhash_dedup import first_of_each_group
from lodestar.llm.source_mix import mixed_documents
from lodestar.sources import read_table
from lodestar.sources.sinks import checkpoint_root


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents in no known language."""
    return documents_in_known_languages(docs, read_table(spark, tables, "pages"))


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Draw the documents that read like those labelled good."""
    return documents_like_good_ones(docs, read_table(spark, tables, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return first_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share, in training order."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language ID", known_languages),
    ("quality classifier", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes a Parquet table that the next one reads."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
