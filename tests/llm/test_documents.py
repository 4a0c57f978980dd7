"""Operators on documents against brute force, exact round trips and held-out accuracy."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from lodestar.llm import importance_sampling, language_id, language_model, packing, quality_rules, simhash_dedup, source_mix, token_files
from lodestar.llm.succinct import EliasFano
from lodestar.sources import read_table


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_source_mix(docs, rows):
    got = by_id(source_mix.mix_sources(docs))
    sizes = {r[0]: len(split(r[1])) for r in rows}
    assert {i: r["size"] for i, r in got.items()} == sizes
    sources = defaultdict(int)
    for r in rows:
        sources[r[3]] += sizes[r[0]]
    order = sorted(sources, key=lambda s: (s is None, s))
    weight = dict(zip(order, [5, 2, 1] * 9))
    target, open_ = {}, set(order)
    while open_:  # share out, stop full sources, share the excess again
        left = sum(sources.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sources[s]}
        target |= {s: 3 * sources[s] for s in full} if full else share
        open_ -= full or open_
    taken = defaultdict(int)
    for r in got.values():
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sources[r.source]
        assert r.taken == r["size"] * len(r.positions) <= 3 * r["size"]
        assert all(0 <= p < 1 for p in r.positions) and list(r.positions) == sorted(r.positions)
        taken[r.source] += r.taken
    for s in order:
        assert abs(taken[s] - target[s]) <= max(sizes[r[0]] for r in rows if r[3] == s) / 2 + 1


def test_mixed_documents_keep_their_columns(docs):
    mixed, plan = source_mix.mixed_documents(docs), by_id(source_mix.mix_sources(docs))
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == {i: len(r.positions) for i, r in plan.items() if r.positions}


def test_packing(docs, rows, tokenizer):
    pieces = packing.packed_documents(docs, tokenizer).collect()
    plain = Tokenizer.from_file(tokenizer)
    ids = {r[0]: np.array(plain.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4") for r in rows}
    found, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        assert p.start == p.piece * 4096 and zlib.crc32(ids[p.doc_id][p.start: p.start + p.length]) == p.ids_crc32
        found[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert found == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(sequences) <= -(-sum(found.values()) // 4096) + 1


@pytest.mark.parametrize("lengths", [[3000] * 50, [1400, 2000] * 40, list(range(1, 400)), [4096, 1, 4095]])
def test_best_fit_is_near_the_bound(lengths):
    matches = packing.match_rounds(Counter(lengths), 4096)
    fill = defaultdict(int)
    for length, _, n, first, each, offset in matches.tolist():
        for i in range(n):
            assert fill[first + i // each] == offset + i % each * length
            fill[first + i // each] += length
    assert max(fill.values()) <= 4096 and sum(fill.values()) == sum(lengths)
    half = sum(x > 2048 for x in lengths)
    assert len(fill) <= max(half, math.ceil(1.1 * sum(lengths) / 4096) + 1, len(lengths) / 2)


def test_token_files(docs, rows, tokenizer, tmp_path):
    token_files_before = token_files.FILE_DOCUMENTS
    token_files.FILE_DOCUMENTS = 4
    try:
        files = token_files.write_token_files(docs, tokenizer, f"file://{tmp_path}/files")
        got = sorted(token_files.read_token_files(files, f"file://{tmp_path}/files").collect())
    finally:
        token_files.FILE_DOCUMENTS = token_files_before
    plain, start = Tokenizer.from_file(tokenizer), 0
    assert files.count() > 1 and len(got) == len(rows)
    for row, r in zip(rows, got):
        ids = np.array(plain.encode(row[1] or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(r) == (row[0], start, len(ids), zlib.crc32(ids))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000)
    packed = token_files.pack_bits(ids, bits)
    assert packed.nbytes == -(-1000 // 64) * 8 * bits and (token_files.unpack_bits(packed, bits)[:1000] == ids).all()


def fingerprint(text):
    w = split(lower(text))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i: i + 4]), 42) for i in range(max(1, len(w) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            root[a] = min(root[b] for b in ids if b == a or linked(a, b))
    return root


def test_simhash(docs, rows):
    got = by_id(simhash_dedup.near_duplicates(docs))
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == components([*prints], lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    kept = simhash_dedup.first_of_each_group(docs.union(docs.where("doc_id = 1")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in got.values()})


@pytest.mark.parametrize("group", [3, 4096])
def test_fingerprints_within_four_bits_are_linked(spark, group):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 30).tolist()
    prints = base + [x ^ sum(1 << int(b) for b in rng.choice(63, int(rng.integers(1, 7)), replace=False)) for x in base * 3]
    got = simhash_dedup.fingerprint_groups(spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long"), 4, group)
    expected = components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in got.collect()} == expected


def test_fingerprints_without_ids_keep_links_apart(spark):
    """Several fingerprints share table entries; the second has no id and alone links the first to the third."""
    far = 0x0F0F << 40
    prints = [(7, 0), (None, 0b1111), (5, 0b11111111), (2**63 - 1, far), (3, far | 1), (None, far | 3), (None, 0x5A5A5A5A << 20)]
    got = simhash_dedup.fingerprint_groups(spark.createDataFrame(prints, "doc_id long, fingerprint long").coalesce(1))
    assert {r.fingerprint: r.component_id for r in got.collect()} == dict(zip([p for _, p in prints], [5, 5, 5, 3, 3, 3, None]))


def test_quality_counts(docs, rows):
    got = by_id(quality_rules.check_quality(docs))
    for i, text, *_ in rows:
        w, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        windows = Counter(tuple(w[k: k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k: k + 3])] > 1 for j in range(3)}
        counts = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and not (r.base_failed and r.kept)


def test_language_model_counts(docs, rows):
    got = by_id(language_model.score_texts(docs))
    tokens = {r[0]: [*split(lower(r[1])), None] for r in rows}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(t for i, x in tokens.items() if not held[i] for t in x)
    total = sum(counts.values())
    for i, x in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(x), sum(t in counts for t in x), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in x))
        assert r.score == pytest.approx(plain_score(x, tokens, held, counts), abs=0.03 * len(x))


def plain_score(text, tokens, held, counts):
    """Log10 probability under interpolated counts of one, two and three tokens, from plain dictionaries."""
    if not PLAIN:
        for i, x in tokens.items():
            for at in range(len(x) if not held[i] else 0):
                for context in [(x[at - 1] if at else "start",), *([(x[at - 2] if at > 1 else "start", x[at - 1])] if at else [])]:
                    PLAIN[context][x[at]] += 1
    total, score = sum(counts.values()), 0
    for at, token in enumerate(text):
        chance = (counts[token] - 0.5) / total if token in counts else 0.5 * len(counts) / total
        for context in [(text[at - 1] if at else "start",), *([(text[at - 2] if at > 1 else "start", text[at - 1])] if at else [])]:
            if context in PLAIN:
                after = PLAIN[context]
                chance = (max(after.get(token, 0) - 0.75, 0) + 0.75 * len(after) * chance) / sum(after.values())
        score += math.log10(chance)
    return score


PLAIN = defaultdict(Counter)


@pytest.mark.parametrize("n, top", [(1, 5), (1000, 10**6), (5000, 2**60), (3000, 3000)])
def test_successors(n, top):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, top, n).astype(np.uint64))
    wanted = np.concatenate([values, rng.integers(0, top + 5, 500).astype(np.uint64)])
    rank, equal = EliasFano(values).successor(wanted)
    assert (rank == np.searchsorted(values, wanted)).all() and (equal == np.isin(wanted, values)).all()
    assert (EliasFano(values).at(np.arange(len(values))) == values).all()


def test_held_out_accuracy(spark, small_dir):
    """On the test corpus: languages as declared, good documents kept, junk found, unseen text predicted."""
    docs, labels = (read_table(spark, small_dir, t) for t in ("documents", "labels"))
    languages = language_id.identify_languages(docs, language_id.page_origins(read_table(spark, small_dir, "pages")))
    known = docs.select("doc_id", "lang").join(languages, "doc_id").collect()
    assert sum(r.lang == r.language and r.kept for r in known) >= 0.97 * len(known)
    for judged in (importance_sampling.resample(docs, labels), quality_rules.check_quality(docs).where("not base_failed")):
        rows = judged.join(labels, "doc_id").collect()
        good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
        assert np.mean(good) > 0.98 and np.mean(bad) < 0.3
    scores = language_model.score_texts(docs).where("held_out").groupBy().sum("score", "base_score").first()
    assert scores[0] > scores[1]


def test_languages_that_are_not_declared(spark, small_dir):
    """Half the documents declare no language, none has a page or a source: the text and the other half must do."""
    docs = read_table(spark, small_dir, "documents")
    hidden = docs.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, null, lang) AS lang", "cast(null AS string) AS source")
    nowhere = spark.createDataFrame([], "doc_id long, markup string, host string")
    found = by_id(language_id.identify_languages(hidden, nowhere))
    unseen = [(r.lang, found[r.doc_id].language) for r in docs.select("doc_id", "lang").where("doc_id % 2 = 0").collect()]
    assert len({lang for lang, _ in unseen}) > 1
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)


def ngrams(text):
    """Tokens, pairs of tokens and pairs of shapes of a text, counted in plain Python."""
    tokens = re.findall(r"[A-Za-z0-9]+|[^A-Za-z0-9\s]+", text or "")
    shapes = [
        (2 * sum(c.isupper() for c in t) > len(t), i > 0 and t == tokens[i - 1], i > 1 and t == tokens[i - 2]) if t.isalnum() else t
        for i, t in enumerate(tokens)
    ]
    return Counter(tokens) + Counter(zip(tokens, tokens[1:])) + Counter(("shapes", *p) for p in zip(shapes, shapes[1:]))


def test_importance_weights_match_plain_counts(spark):
    # Made-up texts; 1 to 40 are labelled good, 41 to 80 bad, and the last two have no words.
    texts = {i: f"the calm river bends near town {i % 3}, and the calm boat waits." for i in range(1, 41)}
    texts |= {i: f"BUY BUY now now !!! deal {i % 3} BUY now" for i in range(41, 81)} | {81: None, 82: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i <= 40), 0) for i in range(1, 81)], "doc_id long, quality int, toxic int")
    got = by_id(importance_sampling.resample(docs, labels))
    held = {r.doc_id for r in docs.where(f"pmod(xxhash64(doc_id), {importance_sampling.FOLDS}) = 0").collect()}
    raw = sum((ngrams(t) for t in texts.values()), Counter())
    target = sum((ngrams(t) for i, t in texts.items() if i <= 40 and i not in held), Counter())
    buckets = importance_sampling.BUCKETS
    for i, text in texts.items():
        expected = sum(n * (math.log((target[g] + 1) / (target.total() + buckets)) - math.log((raw[g] + 1) / (raw.total() + buckets)))
                       for g, n in ngrams(text).items())
        assert got[i].log_weight == pytest.approx(expected, abs=1e-6)
    kept = [r.key for r in got.values() if r.kept]
    assert kept and min(kept) > max(r.key for r in got.values() if not r.kept)
    assert all(got[i].kept for i in range(1, 41)) and not any(got[i].kept for i in range(41, 81))


def test_operators_take_awkward_and_empty_tables(spark, docs, no_docs, tokenizer, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (12, 0, None), (None, None, 1)], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([(1, "http://a.b.com/en/1", "<html lang='en'>"), (2, None, None), (3, "http://x/y/1?z", "")], "page_id long, url string, html string")
    for k, table in enumerate((docs, no_docs)):
        n = table.count()
        assert language_id.identify_languages(table, language_id.page_origins(pages)).count() == n
        assert importance_sampling.resample(table, labels).count() == n
        assert importance_sampling.resample(table, labels.limit(0)).where("kept").count() == n
        assert language_id.documents_in_known_languages(table, pages).columns == table.columns
        for run in (source_mix.mix_sources, simhash_dedup.near_duplicates, quality_rules.check_quality, language_model.score_texts):
            assert run(table).count() == n
        files = token_files.write_token_files(table, tokenizer, f"file://{tmp_path}/{k}")
        assert token_files.read_token_files(files, f"file://{tmp_path}/{k}").count() == n
        assert packing.packed_documents(table, tokenizer).select("doc_id").distinct().count() == n
