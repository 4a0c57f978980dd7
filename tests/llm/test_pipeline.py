"""The whole pipeline on the smallest tables."""

from collections import Counter

import corpus_pipeline
from lodestar.llm import importance_sampling, language_id, simhash_dedup, source_mix


def test_pipeline(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
    assert 0 < packed.select("doc_id").distinct().count() < 1000


def test_stages_judge_rows_not_ids(spark):
    """Made-up documents without an id, or with the same id for different texts, in English and in no language."""
    texts = [" ".join(f"the {a}{b} of the house" for b in "abcdefghij") for a in ("garden", "river", "window", "market")]
    rows = [(None, texts[0], "en", "a"), (None, texts[1], "en", "a"), (7, texts[2], "en", "a"), (7, texts[3], "en", "a"), (7, "", "en", "a"), (None, None, "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    known = language_id.documents_in_known_languages(docs, pages)
    assert Counter(map(tuple, known.collect())) == Counter(rows[:4])
    drawn = importance_sampling.documents_like_good_ones(known, labels)
    assert Counter(map(tuple, drawn.collect())) == Counter(rows[:4])
    alone = simhash_dedup.first_of_each_group(drawn.union(drawn))
    assert Counter(map(tuple, alone.collect())) == Counter(rows[:4])
    assert {tuple(r) for r in source_mix.mixed_documents(alone).collect()} == set(rows[:4])
