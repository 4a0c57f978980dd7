"""QR factors, the models built on them, and the k-means sweep, against NumPy on whole data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators import qr
from lodestar.operators.kmeans_sweep import sweep_kmeans
from lodestar.plans import carbonate_proxy as P
from lodestar.plans.coral import PREDICTOR, RATIOS, samples_of


def test_small_singular_values_survive(spark, monkeypatch):
    """A spread of 1e-10 beside one of 1, which sums of squares can't hold."""
    monkeypatch.setattr(qr, "HELD_GROUPS", 1)
    rng = np.random.default_rng(1)
    planted = np.array([1, 1e-3, 1e-7, 1e-10])
    left = np.linalg.qr(np.column_stack([np.ones(3000), rng.normal(size=(3000, 4))]))[0][:, 1:]
    x = left * planted @ np.linalg.qr(rng.normal(size=(4, 4)))[0]
    rows = [(None if i % 2 else "a", *r) for i, r in enumerate(np.repeat(x, 2, 0).tolist())]
    df = spark.createDataFrame(rows, "g string, a double, b double, c double, d double").repartition(7)
    got = qr.triangular_factors(df, list("abcd"), ["g"]).collect()
    assert sorted(str(r.g) for r in got) == ["None", "a"]
    for r in got:
        assert r.n == 3000
        np.testing.assert_allclose(np.linalg.svd(np.reshape(r.factor, (5, 5))[1:, 1:], compute_uv=False), planted, rtol=1e-4)


def left_out(x, y):
    """Errors of each row under the least-squares fit to all others."""
    x = np.column_stack([np.ones(len(x)), x])
    scale = np.linalg.norm(x, axis=0)
    keep = ~np.eye(len(x), dtype=bool)
    return np.array([y[i] - x[i] / scale @ np.linalg.lstsq(x[k] / scale, y[k], rcond=None)[0] for i, k in enumerate(keep)])


def test_carbonate_models(spark, small_dir):
    samples = samples_of(spark, small_dir).limit(900).checkpoint()
    few = samples.orderBy("sample_id").limit(8).withColumn("genus", F.lit("few"))
    flat = samples.withColumn("genus", F.lit("flat")).withColumn(PREDICTOR, F.lit(200.1))
    tied = samples.withColumn("genus", F.lit("tied")).withColumn("Sr_U", F.col("Li_Ca") * 3 + 1)
    none = samples.withColumn("genus", F.lit(None).cast("string"))
    every = samples.unionByName(few).unionByName(flat).unionByName(tied).unionByName(none).checkpoint()
    got = {r.genus: r for r in P.carbonate_models(every).collect()}
    data = every.select("genus", PREDICTOR, *RATIOS).toPandas().dropna(subset=[PREDICTOR, *RATIOS])
    assert set(got) == {None if g != g else g for g in data["genus"].unique()}
    judged = 0
    for genus, rows in data.groupby("genus", dropna=False):
        r = got[None if genus != genus else genus]
        assert r.n == len(rows)
        if r.genus in ("few", "flat", "tied") or r.n < 9:
            assert r[2:] == (None,) * 4
            continue
        x, y = rows[RATIOS].to_numpy(), rows[PREDICTOR].to_numpy()
        errors = left_out(x, y)
        assert r.rmse == pytest.approx(np.sqrt(np.mean(errors**2)), rel=1e-6)
        assert r.r2_left_out == pytest.approx(1 - errors @ errors / ((y - y.mean()) ** 2).sum(), rel=1e-6, abs=1e-8)
        ones = np.column_stack([np.ones(len(x)), x])
        np.testing.assert_allclose(r.intercept + x @ np.array(r.slopes), ones @ np.linalg.lstsq(ones, y, rcond=None)[0], atol=1e-5)
        judged += 1
    assert judged >= 2


def test_ratio_dependence(spark, small_dir):
    samples = samples_of(spark, small_dir)
    data = samples.select("genus", *RATIOS).toPandas().dropna(subset=RATIOS)
    for r in P.ratio_dependence(samples).filter("genus is not null and inflation is not null").collect():
        x = data.loc[data["genus"] == r.genus, RATIOS]
        assert r.n == len(x)
        assert r.inflation == pytest.approx(np.linalg.inv(np.corrcoef(x.to_numpy().T))[RATIOS.index(r.element)][RATIOS.index(r.element)], rel=1e-5)


def test_sweep_of_few_points(spark):
    points = spark.createDataFrame([(1.0, 2.0)] * 5 + [(None, 1.0)], "a double, b double")
    assert [tuple(r) for r in sweep_kmeans(points, ["a", "b"], [3]).collect()] == [(3, 0, 5, 0.0)]
    assert sweep_kmeans(points.limit(0), ["a", "b"], [3]).count() == 0
