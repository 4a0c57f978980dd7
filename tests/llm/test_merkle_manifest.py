"""The manifest against a plain tree built level by level."""

from hashlib import sha256

import pytest

from lodestar.llm import merkle_manifest
from lodestar.llm.merkle_manifest import check_against_manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)))


def tree(nodes):
    """The root, and for each leaf its steps: the run and the place in it."""
    steps, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i: i + 8] for i in range(0, len(nodes), 8)]
        for i, spot in enumerate(spots):
            steps[i].append((runs[spot // 8], spot % 8))
        nodes, spots = [digest("".join(r)) for r in runs], [s // 8 for s in spots]
    return nodes[0], steps


def expected(rows):
    languages = {}
    for r in rows:
        languages.setdefault(r["lang"], []).append(r)
    order = sorted(languages, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in order:
        members = sorted(languages[lang], key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf(r, r["text"])))
        trees.append((members, *tree([leaf(r, r["text"]) for r in members])))
    root, above = tree([subroot for _, subroot, _ in trees])
    found = []
    for (members, subroot, steps), top in zip(trees, above):
        for r, own in zip(members, steps):
            node, siblings = leaf(r, r["received"]), ""
            for run, place in own + top:
                siblings += "".join(run[:place] + run[place + 1:])
                node = digest("".join(run[:place] + [node] + run[place + 1:]))
            found.append((r["doc_id"], leaf(r, r["text"]), subroot, root, digest(siblings), node, node == root))
    return sorted(found, key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, number string, tree string"


@pytest.mark.parametrize("levels", [1, 2, 4])
@pytest.mark.parametrize("languages", [1, 3, 20])
def test_equals_plain_tree(spark, levels, languages, monkeypatch):
    """Made-up documents; every fourth arrives with another text."""
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    names = [None, "", "é", "z", "en", *map(str, range(20))][:languages] if languages > 1 else ["en"]
    rows = []
    for i in range(700 if languages < 20 else 260):
        text = [None, "", "Ünïcode \U0001f600", f"text {i}"][i % 11 if i % 11 < 3 else 3]
        lang = names[-1] if i % 3 == 0 else names[i * 7 % len(names)]  # a third of all rows has one language
        rows.append(dict(doc_id=2**60 + i * 37 % 1009, source=None if i % 5 else "s", lang=lang, n_chars=i, text=text, received="changed" if i % 4 == 0 else text, number="x", tree="y"))
    rows += [dict(rows[5])] * 3 + [dict(rows[7], doc_id=None)]
    got = check_against_manifest(spark.createDataFrame(rows, SCHEMA).repartition(6), "received")
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


@pytest.mark.parametrize("n", [0, 1, 8, 9, 64])
def test_small_trees(spark, n, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LEVELS", 1)
    rows = [dict(doc_id=i, source="s", lang="en", n_chars=1, text="a", received="a", number="", tree="") for i in range(n)]
    got = check_against_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == (expected(rows) if n else []) and all(r.verified for r in got)
