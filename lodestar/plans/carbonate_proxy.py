"""How well the element ratios of a coral skeleton tell the carbonate ion of its sea water.

One linear model per genus uses all seven ratios. It is judged on samples left out of the
fit, and a second table tells which slopes can be read at all, as some ratios move together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.vectors import vec_dot, vec_sub
from lodestar.operators.qr import centred_factor, triangular_factors
from lodestar.operators.reshape import join_null_safe
from lodestar.plans.coral import PREDICTOR, RATIOS, complete_ratios, samples_of
from lodestar.sources.sinks import checkpoint_root

WIDTH = len(RATIOS)
#: A sample with a leverage this close to 1 is the only one that fixes some direction of the fit.
SOLE = 1e-9


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Models from factors of (1, ratios, carbonate ion); no values where there is no single fit."""
    fits = []
    for genus, n, factor in zip(rows["genus"], rows["n"], rows["factor"]):
        factor = np.reshape(factor, (WIDTH + 2, WIDTH + 2))
        ratios, carbonate = centred_factor(factor[:-1, :-1]), factor[1:, -1]
        if n < WIDTH + 2 or ratios is None or not np.linalg.norm(carbonate) > 1e-13 * np.linalg.norm(factor[:, -1]):
            fits.append((genus, n, None, None, None, None, None, None))
            continue
        inverse, means = np.linalg.inv(ratios), factor[0, 1:] / factor[0, 0]
        slopes = inverse @ carbonate[:-1]
        fits.append((genus, n, means[-1] - slopes @ means[:-1], slopes, means[:-1], means[-1], inverse.T.ravel(), carbonate @ carbonate))
    return pd.DataFrame(fits, columns=["genus", "n", "intercept", "slopes", "means", "mean", "inverse", "spread"])


def _models(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return map(_fit, batches)


def carbonate_models(samples: DataFrame) -> DataFrame:
    """Per genus: the fit of carbonate ion to the seven ratios, and its error on left-out samples.

    The error of a sample under the fit to all others follows from its error under the
    common fit and its leverage, so no fit is made twice. Everything but ``n`` is NULL where
    carbonate ion is constant or a fit isn't unique."""
    checkpoint_root(samples.sparkSession)
    rows = complete_ratios(samples.filter(F.col(PREDICTOR).isNotNull())).select("genus", PREDICTOR, *RATIOS).checkpoint()
    models = triangular_factors(rows, [*RATIOS, PREDICTOR], ["genus"]).mapInPandas(
        _models, "genus string, n long, intercept double, slopes array<double>, means array<double>, mean double, inverse array<double>, spread double"
    ).checkpoint()
    known = models.filter(F.col("slopes").isNotNull()).select("genus", "slopes", "means", "mean", "inverse")
    judged = join_null_safe(rows.select("genus", PREDICTOR, F.array(*RATIOS).alias("ratios")), known, ["genus"])
    judged = judged.withColumn("ratios", vec_sub("ratios", "means", WIDTH))
    turned = [sum((F.col("ratios")[i] * F.col("inverse")[j * WIDTH + i] for i in range(j + 1)), F.lit(0.0)) for j in range(WIDTH)]
    judged = judged.select(
        "genus", (F.col(PREDICTOR) - F.col("mean") - vec_dot("ratios", "slopes", WIDTH)).alias("error"), F.array(*turned).alias("turned"))
    judged = judged.select("genus", "error", vec_dot("turned", "turned", WIDTH).alias("leverage"))
    judged = join_null_safe(judged, models.select("genus", "n"), ["genus"])
    free = 1 - 1 / F.col("n") - F.col("leverage")
    errors = judged.groupBy("genus").agg(F.min(free).alias("free"), F.sum(F.pow(F.try_divide("error", free), 2)).alias("squares"))
    errors = errors.filter(F.col("free") > SOLE).select("genus", "squares")
    judgeable = F.col("squares").isNotNull()
    return join_null_safe(models, errors, ["genus"], "left").select(
        "genus", "n", *[F.when(judgeable, F.col(c)).alias(c) for c in ("intercept", "slopes")],
        F.sqrt(F.col("squares") / F.col("n")).alias("rmse"), (1 - F.col("squares") / F.col("spread")).alias("r2_left_out"))


def coral_carbonate_proxy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well all seven ratios together reconstruct carbonate ion, per genus."""
    return carbonate_models(samples_of(spark, base_dir))


def _dependence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for genus, n, factor in zip(rows["genus"], rows["n"], rows["factor"]):
            ratios = centred_factor(np.reshape(factor, (WIDTH + 1, WIDTH + 1)))
            condition, inflation = None, [None] * WIDTH
            if ratios is not None:
                ratios = ratios / np.linalg.norm(ratios, axis=0)
                sizes = np.linalg.svd(ratios, compute_uv=False)
                condition, inflation = sizes[0] / sizes[-1], (np.linalg.inv(ratios) ** 2).sum(1)
            found += [(genus, n, condition, *pair) for pair in zip(RATIOS, inflation)]
        yield pd.DataFrame(found, columns=["genus", "n", "condition", "element", "inflation"])


def ratio_dependence(samples: DataFrame) -> DataFrame:
    """Per genus and ratio: ``inflation``, by how much the variance of the ratio's slope grows
    because other ratios move with it, and ``condition``, greatest over least spread of the
    standardised ratios in any direction. NULL where a ratio is constant or fixed by others."""
    return triangular_factors(complete_ratios(samples), RATIOS, ["genus"]).mapInPandas(
        _dependence, "genus string, n long, condition double, element string, inflation double")


def coral_ratio_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which element ratios move together, so that their slopes can't be told apart."""
    return ratio_dependence(samples_of(spark, base_dir))
