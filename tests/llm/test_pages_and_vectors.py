"""URL verdicts and embedding links against plain Python."""

import math
from collections import Counter

import numpy as np
import pytest

from lodestar.llm import url_filter, vector_dedup


def test_rules_and_parts(spark):
    cases = {  # url: host, path, rule
        "http://A.Com/x": ("a.com", "/x", "com/"),
        "https://www.example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "x://notexample.com/en/a": ("notexample.com", "/en/a", "com/"),
        "http://b.net/es/#f": ("b.net", "/es/", "net/es/"),
        "http://b.net/en/": ("b.net", "/en/", None),
        "http://b.com": ("b.com", "", None),
        "no scheme": ("", "", None),
        "a://b?c://d/e": ("b", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [(i, u, 1) for i, u in enumerate(cases)]
    got = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string, score int")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [*cases.values()]
    assert all(r.verdict == url_filter.RULES.get(r.rule, r.verdict) for r in got)
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_models_tell_addresses_apart(spark):
    """Made-up addresses: good ones speak of gardens, bad ones of casinos; others are like one or the other."""
    rows = [(f"http://{w}{i}.{t}/{p}{i}", t) for i in range(150) for w, p, t in (("garden", "plants", "com"), ("casino", "win", "net"), ("garden", "plants", "org"), ("casino", "win", "org"))]
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "page_id long, url string")
    got = url_filter.filter_urls(pages, {"com/": "allow", "net/": "block"}).collect()
    free = [r for r in got if r.rule is None]
    assert len(free) == 300 and np.mean([(r.verdict == "allow") == ("garden" in r.host) for r in free]) > 0.98


def test_scores_count_every_ngram_apart(spark):
    """Made-up addresses with thousands of different n-grams, some with rare characters."""
    rng = np.random.default_rng(11)
    urls = [f"http://h{rng.integers(1 << 40):x}.{t}/{rng.integers(1 << 60):x}" for t in ("com", "net", "org") * 150] + [None, "", "\2\3\2 é"]
    got = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3), {"com/": "allow", "net/": "block"})
    rows = got.selectExpr("*", "pmod(xxhash64(page_id), 5) = 0 as held").collect()
    grams, contexts = {"allow": Counter(), "block": Counter()}, {"allow": Counter(), "block": Counter()}

    def steps(url):
        signs = [-1] * 5 + [*(url or "").encode(), -2]
        return [[(*signs[i - k: i], signs[i]) for k in range(6)] for i in range(5, len(signs))]

    for r in rows:
        for gram in (g for step in steps(urls[r.page_id]) for g in step if r.rule and not r.held):
            grams[r.verdict][gram] += 1
            contexts[r.verdict][gram[:-1]] += 1
    for r in rows:
        ratios = []
        for step in steps(urls[r.page_id]):
            chance = {"allow": 1 / 256, "block": 1 / 256}
            for gram in step:
                chance = {v: (grams[v][gram] + 4 * c) / (contexts[v][gram[:-1]] + 4) for v, c in chance.items()}
            ratios.append(math.log(chance["allow"] / chance["block"]))
        assert r.score == pytest.approx(np.mean(ratios), abs=1e-9)
    assert len(rows) == len(urls)


@pytest.mark.parametrize("group", [40, 4096])
def test_links_equal_brute_force(spark, group, monkeypatch):
    monkeypatch.setattr(vector_dedup, "GROUP", group)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 24))
    near = centres[rng.integers(0, 30, 200)] + rng.normal(size=(200, 24)) * rng.choice([0.05, 0.3], (200, 1))
    x = np.concatenate([centres, near, near[:20], rng.normal(size=(100, 24))]).astype(np.float32)
    odd = [None, [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, [], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    n = links.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= n).all() and found.sum() >= 0.97 * n.sum()
    root = np.arange(len(x))
    for _ in range(50):
        root = np.array([root[row].min() for row in links])
    assert np.mean([got[i].component_id == root[i] for i in range(len(x))]) > 0.97
    assert [got[1000 + i].n_links for i in range(8)] == [0] * 6 + [1, 1]
    assert all(got[i].kept == (got[i].component_id == i) for i in got) and len(got) == len(rows)


def test_no_vectors(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
