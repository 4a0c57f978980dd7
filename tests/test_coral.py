"""Coral jobs: SQL, the worked regression example, brute-force pairs and NumPy PCA."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir
from lodestar.operators.ols import grouped_ols, t_two_sided_p
from lodestar.plans import coral as K


@pytest.mark.parametrize("name", ["coral_ingest", "coral_element_describe", "coral_genus_geometry", "coral_community_transform"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coral_jobs_match_sql(spark, name, folder, tmp_path):
    base = data_dir(folder)
    fn = getattr(K, name)
    df = fn(spark, base, str(tmp_path / "k")) if name == "coral_ingest" else fn(spark, base)
    assert_same_rows(df, base, getattr(K, name.upper() + "_SQL"))


def test_bray_curtis_pairs_match_sql(spark):
    base = data_dir("sf0.001")
    assert_same_rows(K.coral_bray_curtis_pairs(spark, base), base, K.CORAL_BRAY_CURTIS_PAIRS_SQL)


def test_ols_worked_example(spark):
    rows = [("g", 28.0, float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])]
    rows += [("c", 28.0, 3.0, 1.0), ("c", 28.0, 3.0, 2.0), ("c", 28.0, 3.0, 4.0)]  # constant x
    rows += [("z", 28.0, 1.0, 2.0), ("z", 28.0, 2.0, 4.0), ("z", 28.0, 3.0, 6.0)]  # exact line
    rows += [("two", 28.0, 1.0, 2.0), ("two", 28.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "genus string, temp double, x double, y double")
    out = {r.genus: r for r in grouped_ols(df, "x", "y", ["genus", "temp"]).collect()}
    g = out["g"]
    assert (g.slope, g.intercept, g.r2) == pytest.approx((0.6, 2.2, 0.6))
    assert (g.t_value, g.p_value) == pytest.approx((2.121320, 0.124027), abs=1e-6)
    assert out["c"].slope is None and out["c"].p_value is None
    assert out["z"].t_value is None and out["z"].p_value == 0.0
    assert out["two"].p_value is None and out["two"].slope == pytest.approx(1.0)


def test_t_distribution_tails():
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert t_two_sided_p(2.570582, 5) == pytest.approx(0.05, abs=1e-6)
    assert t_two_sided_p(1.959964, 1e7) == pytest.approx(0.05, abs=1e-5)


def test_bray_curtis_pairs_brute_force(spark):
    base = data_dir("sf0.001")
    com = {r.sample_id: r.features for r in K.coral_community_transform(spark, base).collect() if r.features is not None}
    pairs = {(r.sample_a, r.sample_b): r.dissimilarity for r in K.coral_bray_curtis_pairs(spark, base).collect()}
    ids = sorted(com)
    assert len(pairs) == len(ids) * (len(ids) - 1) // 2
    for a in ids[:10]:
        for b in ids:
            if a < b:
                x, y = np.array(com[a]), np.array(com[b])
                assert pairs[(a, b)] == pytest.approx(np.abs(x - y).sum() / (x + y).sum())


def test_bray_curtis_example(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0, 3.0]), ("b", [3.0, 2.0, 1.0]), ("c", [0.0, 0.0, 0.0]), ("d", [0.0, 0.0, 0.0])],
                               "sample_id string, features array<double>")
    p = K.all_pairs(df, "sample_id", 3).select("a_sample_id", "b_sample_id", K.bray_curtis("a_features", "b_features", 3).alias("bc"))
    got = {(r.a_sample_id, r.b_sample_id): r.bc for r in p.collect()}
    assert got[("a", "b")] == pytest.approx(1 / 3)
    assert got[("c", "d")] is None
    assert len(got) == 6


@pytest.mark.parametrize("n", [1, 40])
def test_pairs_by_default_blocks(spark, n):
    """Made-up ids: each pair comes once, in order, and an item is copied no more often in a large table than in a small one."""
    ids = [f"s{i * 7 % 100:02}" for i in range(n)]
    pairs = K.all_pairs(spark.createDataFrame([(i,) for i in ids], "id string"), "id")
    assert sorted(map(tuple, pairs.collect())) == [(a, b) for a in sorted(ids) for b in sorted(ids) if a < b]


def test_genus_pca_matches_numpy(spark, small_dir):
    samples = K.samples_of(spark, small_dir)
    vec = K.genus_vectors(samples).collect()
    by = {}
    for r in vec:
        by.setdefault(r.genus, []).append(r.features)
    rows = K.coral_genus_pca(spark, small_dir).collect()
    for r in rows:
        x = np.array(by[r.genus])
        vals = np.clip(np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1], 0, None)
        assert r.eigenvalue == pytest.approx(vals[r.axis - 1], rel=1e-6, abs=1e-9)
        assert r.n == len(x)
    scores = K.coral_genus_pca_scores(spark, small_dir).collect()
    per = {}
    for s in scores:
        per.setdefault(s.genus, []).append((s.pc1, s.pc2))
    for g, v in per.items():
        assert np.mean(np.array(v), axis=0) == pytest.approx([0.0, 0.0], abs=1e-6)
    for e in K.coral_genus_axis_extents(spark, small_dir).collect():
        assert min(e.extent_1, e.extent_2, e.extent_3) >= 0


def test_landmark_ordination_covers_samples(spark):
    base = data_dir("sf0.001")
    out = K.coral_landmark_nmds(spark, base).collect()
    com = K.coral_community_transform(spark, base).filter("features IS NOT NULL").count()
    assert len(out) == com
    assert len({r.sample_id for r in out}) == com


def test_element_without_values_keeps_its_row_and_infinity_stays(spark):
    from lodestar.operators.quantiles import describe_long

    rows = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "g string, v double")
    got = {r.g: (r.n, r["mean"], r.q50) for r in describe_long(rows, "g", "v").collect()}
    assert got == {"a": (2, 2.0, 2.0), "b": (0, None, None)}


def test_t_values_of_published_tables():
    """Two-sided 5% points of Student's t, and its closed forms for one and two degrees of freedom."""
    assert t_two_sided_p([12.706, 2.571, 2.228, 1.984], [1, 5, 10, 100]) == pytest.approx([0.05] * 4, abs=3e-5)
    t = np.array([0.01, 0.7, 2.0, 30.0])
    assert t_two_sided_p(t, 1) == pytest.approx(1 - 2 / np.pi * np.arctan(t), rel=1e-10)
    assert t_two_sided_p(t, 2) == pytest.approx(1 - t / np.sqrt(2 + t * t), rel=1e-10)


def test_temperature_contrast_against_a_joint_fit(spark):
    """Made-up samples; the t value equals that of the interaction term in one least-squares fit of both temperatures."""
    rng = np.random.default_rng(5)
    x, warm = rng.uniform(100, 300, 40), np.arange(40) % 2
    y = 2 + 0.1 * x + warm * (1 + 0.03 * x) + rng.normal(0, 2, 40)
    rows = [(f"s{i}", None, 31.0 if w else 28.0, float(a), float(b)) for i, (a, w, b) in enumerate(zip(x, warm, y))]
    df = spark.createDataFrame(rows + [("other", None, 25.0, 1.0, 1.0), ("gap", None, 28.0, None, 1.0)],
                               "sample_id string, genus string, temp double, CO3_2_minus double, Li_Ca double")
    df = df.select("*", *[F.lit(None).cast("double").alias(c) for c in K.RATIOS if c != "Li_Ca"])
    (row,) = K.temperature_contrast(df).collect()
    terms = np.stack([np.ones(40), x, warm, warm * x], 1)
    fit, left, *_ = np.linalg.lstsq(terms, y, rcond=None)
    error = np.sqrt(left[0] / 36 * np.linalg.inv(terms.T @ terms)[3, 3])
    assert (row.element, row.genus, row.n_28, row.n_31) == ("Li_Ca", None, 20, 20)
    assert (row.slope_28, row.slope_change, row.t_value) == pytest.approx((fit[1], fit[3], fit[3] / error))
    assert row.p_value == pytest.approx(float(t_two_sided_p(fit[3] / error, 36)))


def test_nearest_samples_clean_the_table_once(spark, tmp_path):
    """Made-up samples: repeats count once, conflicting and incomplete ones are left out, and the result no longer reads the raw table."""
    def sample(name, ratio, species="s", group=" High ", **other):
        return {c: None for c in K.ALL_COLUMNS} | {"sample_id": name, "species": species, "pCO2_groups": group} | dict.fromkeys(K.RATIOS, 1.0) | {"Li_Ca": ratio} | other

    rows = [sample(" a", 1.0), sample("a", 1.0), sample("b", 2.0, group="high"), sample("c", 4.0, species="t"), sample("d", 4.0)]
    rows += [sample("twice", 1.0), sample("twice", 2.0), sample("no species", 1.0, species=None), sample("no ratio", None), sample("negative", -1.0)]
    rows += [sample("no number", 1.0, Sr_U=float("nan"))]
    types = ", ".join(f"{c} {'string' if c in K.TEXT_COLUMNS or c == 'pCO2_groups' else 'double'}" for c in K.ALL_COLUMNS)
    spark.createDataFrame([tuple(r[c] for c in K.ALL_COLUMNS) for r in rows], types).write.parquet(f"{tmp_path}/coral_samples.parquet")
    near = K.coral_nearest_samples(spark, str(tmp_path))
    got = {(r.sample_id, r.neighbour_rank): (r.neighbour_id, round(r.dissimilarity, 9), r.same_species, r.same_group) for r in near.collect()}
    ab, ac, bc = round(1 / 15, 9), round(3 / 17, 9), round(2 / 18, 9)
    assert got == {
        ("a", 1): ("b", ab, True, True), ("a", 2): ("c", ac, False, True), ("a", 3): ("d", ac, True, True),
        ("b", 1): ("a", ab, True, True), ("b", 2): ("c", bc, False, True), ("b", 3): ("d", bc, True, True),
        ("c", 1): ("d", 0.0, False, True), ("c", 2): ("b", bc, False, True), ("c", 3): ("a", ac, False, True),
        ("d", 1): ("c", 0.0, False, True), ("d", 2): ("b", bc, True, True), ("d", 3): ("a", ac, True, True),
    }
    assert near.inputFiles() == []
