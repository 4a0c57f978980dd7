"""Coral chemistry: sample cleaning, regression screens of element ratios against
carbonate ion, ordination of the element-ratio profiles, and per-genus PCA.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.numeric import col_of, round_half_away
from lodestar.operators.isotonic import monotone_fit
from lodestar.operators.neighbours import nearest_rows
from lodestar.operators.nmds import bray_curtis_matrix, place, scale_landmarks
from lodestar.operators.ols import grouped_ols, t_test_p
from lodestar.operators.ordination import refine_ordination
from lodestar.operators.pca import grouped_pca, intrinsic_dimension
from lodestar.operators.quantiles import describe_long
from lodestar.operators.reshape import join_null_safe, melt, unique_by_key
from lodestar.sources.sinks import checkpoint_root, work_path, write_tables
from lodestar.sources.tables import read_table

# Columns of the sample table, in order.
TEXT_COLUMNS = ["sample_id", "family", "genus", "species", "region"]
NUMERIC_COLUMNS = [
    "temp", "pCO2", "pCO2_groups", "pH_sw", "H2CO3", "HCO3_minus", "CO3_2_minus", "TA", "DIC_sw", "net_calc",
    "Li_Ca", "Li_Ca_sd", "B_Ca", "B_Ca_sd", "Mg_Ca", "Mg_Ca_sd", "Sr_Ca", "Sr_Ca_sd", "U_Ca", "U_Ca_sd",
    "Li_Mg", "Sr_U", "d11B", "d11B_sd", "pH_cf", "DIC_cf",
]
ALL_COLUMNS = TEXT_COLUMNS + NUMERIC_COLUMNS
# The seven element ratios (responses and ordination features) and the predictor.
RATIOS = ["Li_Ca", "B_Ca", "Mg_Ca", "Sr_Ca", "U_Ca", "Li_Mg", "Sr_U"]
PREDICTOR = "CO3_2_minus"
ALPHA = 0.05
# Automatic community transform: square root above this maximum, then Wisconsin
# double standardisation above the second one.
SQRT_ABOVE = 50.0
WISCONSIN_ABOVE = 9.0
VARIANCE_THRESHOLD = 0.95
NMDS_SEED = 123
LANDMARKS = 150
# Blocks of samples that meet each other when all pairs are formed.
PAIR_BLOCKS = 16
# Samples that a task compares with all landmarks at once.
SAMPLES_AT_ONCE = 500


def ingest_split(raw: DataFrame):
    """(clean samples, quarantined rows): text trimmed, pCO2 groups lower-cased, NaN
    as NULL, exact repeats once, sample ids with conflicting rows quarantined."""
    cols = []
    for c in ALL_COLUMNS:
        if c in TEXT_COLUMNS:
            cols.append(F.trim(F.col(c)).alias(c))
        elif c == "pCO2_groups":
            cols.append(F.lower(F.trim(F.col(c))).alias(c))
        else:
            cols.append(F.nullif(F.col(c).cast("double"), F.lit(float("nan"))).alias(c))
    t = raw.select(*cols)
    split = unique_by_key(t, ["sample_id"])
    return split.kept, split.quarantined


def samples_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_split(read_table(spark, base_dir, "coral_samples"))[0]


def coral_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: clean the samples, write the quarantined rows and the sample table, and
    return the written samples."""
    out = out_dir or work_path(spark, base_dir, "coral")
    kept, bad = ingest_split(read_table(spark, base_dir, "coral_samples"))
    return write_tables({"quarantine": bad, "samples": kept}, out)["samples"]


def long_ratios(samples: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., element, value) with one row per sample and ratio."""
    return melt(samples, keep, {r: F.col(r) for r in RATIOS}, "element", "value")


def grouped_ols_of(samples: DataFrame) -> DataFrame:
    long = long_ratios(samples, ["genus", "family", "temp", PREDICTOR])
    fits = grouped_ols(long, PREDICTOR, "value", ["element", "genus", "temp"], extra=[F.min("family").alias("family")])
    return fits.select("element", "genus", "family", "temp", "n", "slope", "intercept", "r2", "t_value", "p_value")


def coral_grouped_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per element, genus and temperature: least-squares fit of the ratio on carbonate
    ion, with the slope's two-sided p-value."""
    return grouped_ols_of(samples_of(spark, base_dir))


def coral_significance_screen(spark: SparkSession, base_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Fits whose slope is significant at ``alpha`` (no multiple-testing correction)."""
    fits = grouped_ols_of(samples_of(spark, base_dir))
    return fits.filter(F.col("p_value").isNotNull() & (F.col("p_value") <= alpha)).select(
        "element", "genus", "family", "temp", "p_value"
    )


def temperature_contrast(samples: DataFrame, low: int = 28, high: int = 31) -> DataFrame:
    """Per element and genus: do the slopes on carbonate ion differ between two temperatures?

    One aggregation gives the centred sums at both temperatures. The difference of the
    slopes is tested with the residual variance of both fits together."""
    long = long_ratios(samples.filter(F.col("temp").isin(low, high) & F.col(PREDICTOR).isNotNull()), ["genus", "temp", PREDICTOR])
    long, x = long.filter(F.col("value").isNotNull()), F.col(PREDICTOR)
    sums = []
    for t in (low, high):
        here = F.col("temp") == t
        y = F.when(here, F.col("value"))
        sums += [
            F.count(y).alias(f"n_{t}"), (F.min(F.when(here, x)) < F.max(F.when(here, x))).alias(f"varies_{t}"),
            F.regr_sxx(y, x).alias(f"sxx_{t}"), F.regr_sxy(y, x).alias(f"sxy_{t}"), F.regr_syy(y, x).alias(f"syy_{t}"),
        ]
    fits = long.groupBy("element", "genus").agg(*sums).filter(F.col(f"varies_{low}") & F.col(f"varies_{high}"))
    slope = {t: F.col(f"sxy_{t}") / F.col(f"sxx_{t}") for t in (low, high)}
    left = sum(F.greatest(F.lit(0.0), F.col(f"syy_{t}") - slope[t] * F.col(f"sxy_{t}")) for t in (low, high))
    freedom = F.col(f"n_{low}") + F.col(f"n_{high}") - 4
    error = F.sqrt(F.try_divide(left, freedom) * (1 / F.col(f"sxx_{low}") + 1 / F.col(f"sxx_{high}")))
    testable = (freedom > 0) & (left > 1e-12 * (F.col(f"syy_{low}") + F.col(f"syy_{high}")))
    fits = fits.select(
        "element", "genus", f"n_{low}", f"n_{high}", slope[low].alias(f"slope_{low}"), slope[high].alias(f"slope_{high}"),
        (slope[high] - slope[low]).alias("slope_change"),
        F.when(testable, F.try_divide(slope[high] - slope[low], error)).alias("t_value"), freedom.cast("double").alias("_freedom"),
    )
    return fits.withColumn("p_value", t_test_p(F.col("t_value"), F.col("_freedom"))).drop("_freedom")


def coral_temperature_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the response to carbonate ion differs between the 28 and 31 degree treatments."""
    return temperature_contrast(samples_of(spark, base_dir))


def complete_ratios(samples: DataFrame) -> DataFrame:
    cond = None
    for r in RATIOS:
        c = F.col(r).isNotNull()
        cond = c if cond is None else cond & c
    return samples.filter(cond)


def community_split(samples: DataFrame):
    """(transformed rows, quarantined rows with a negative ratio)."""
    base = complete_ratios(samples.filter(F.col("species").isNotNull() & F.col("pCO2_groups").isNotNull()))
    neg = None
    for r in RATIOS:
        c = F.col(r) < 0
        neg = c if neg is None else neg | c
    bad = base.filter(neg)
    good = base.filter(~neg)
    # Column maxima: one small aggregate, read as literals.
    maxima = good.agg(*[F.max(r).alias(r) for r in RATIOS]).first()
    col_max = [float(maxima[r]) if maxima[r] is not None else 0.0 for r in RATIOS]
    top = max(col_max) if col_max else 0.0
    vals = [F.col(r) for r in RATIOS]
    if top > SQRT_ABOVE:
        vals = [F.sqrt(v) for v in vals]
        col_max = [math.sqrt(m) for m in col_max]
        top = math.sqrt(top)
    if top > WISCONSIN_ABOVE:
        vals = [F.when(F.lit(m) > 0, v / F.lit(m)).otherwise(F.lit(0.0)) for v, m in zip(vals, col_max)]
        total = vals[0]
        for v in vals[1:]:
            total = total + v
        arr = F.when(total != 0, F.array(*[v / total for v in vals]))
    else:
        arr = F.array(*vals)
    out = good.select("sample_id", "species", "pCO2_groups", arr.alias("features"))
    return out, bad


def community_of(samples: DataFrame) -> DataFrame:
    return community_split(samples)[0]


def coral_community_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: write the samples with a negative ratio to a quarantine table, and the seven
    ratios of each other complete sample on the ordination scale; return the latter."""
    good, bad = community_split(samples_of(spark, base_dir))
    return write_tables({"quarantine": bad, "features": good}, work_path(spark, base_dir, "community"))["features"]


def bray_curtis(a, b, dim: int = len(RATIOS)):
    """sum |a - b| / sum (a + b) over ``dim`` values of two vector columns; NULL when
    the denominator is 0."""
    a, b = col_of(a), col_of(b)
    num = None
    den = None
    for i in range(dim):
        t = F.abs(a[i] - b[i])
        s = a[i] + b[i]
        num = t if num is None else num + t
        den = s if den is None else den + s
    return F.when(den != 0, num / den)


def all_pairs(items: DataFrame, key: str, blocks: int = PAIR_BLOCKS) -> DataFrame:
    """Every unordered pair of items (left key < right key) by an equi-join on pairs of blocks.

    Items are cut into ``blocks`` blocks in the order of their keys, and each is copied once for
    every block, its own twice. So each two blocks meet once, the copies grow no faster than
    the items, and no task holds more than a few blocks."""
    checkpoint_root(items.sparkSession)
    items = items.repartitionByRange(blocks, key).withColumn("_own", F.spark_partition_id()).checkpoint()
    names, own = [c for c in items.columns if c != "_own"], F.col("_own")
    left = items.select(*[F.col(c).alias(f"a_{c}") for c in names], own.alias("_p"), F.explode(F.sequence(own, F.lit(blocks - 1))).alias("_q"))
    right = items.select(*[F.col(c).alias(f"b_{c}") for c in names], own.alias("_q"), F.explode(F.sequence(F.lit(0), own)).alias("_p"))
    # The few copies make many pairs, so they are dealt out by number, not by size.
    left, right = (side.repartition(blocks * (blocks + 1) // 2, "_p", "_q") for side in (left, right))
    return left.join(right, ["_p", "_q"]).filter(F.col(f"a_{key}") < F.col(f"b_{key}")).drop("_p", "_q")


def bray_curtis_pairs_of(community: DataFrame) -> DataFrame:
    pairs = all_pairs(community.filter(F.col("features").isNotNull()).select("sample_id", "features"), "sample_id")
    return pairs.select(
        F.col("a_sample_id").alias("sample_a"), F.col("b_sample_id").alias("sample_b"),
        bray_curtis(F.col("a_features"), F.col("b_features")).alias("dissimilarity"),
    )


def coral_bray_curtis_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bray-Curtis dissimilarity of every unordered pair of transformed samples."""
    return bray_curtis_pairs_of(community_of(samples_of(spark, base_dir)))


def nearest_samples_of(community: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most similar samples of each sample, and whether species and treatment are the same."""
    items = community.filter(F.col("features").isNotNull())
    near = nearest_rows(items.select(F.col("sample_id").alias("id"), "features"), k).withColumnRenamed("id", "sample_id")
    own = items.select("sample_id", "species", "pCO2_groups")
    other = items.select(F.col("sample_id").alias("neighbour_id"), F.col("species").alias("_species"), F.col("pCO2_groups").alias("_group"))
    return near.join(own, "sample_id").join(other, "neighbour_id").select(
        "sample_id", "neighbour_rank", "neighbour_id", "dissimilarity",
        (F.col("species") == F.col("_species")).alias("same_species"), (F.col("pCO2_groups") == F.col("_group")).alias("same_group"))


def coral_nearest_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most similar samples of every complete sample."""
    checkpoint_root(spark)
    # Scaling the ratios, the search and the comparison of its pairs all read the clean samples.
    samples = samples_of(spark, base_dir).select("sample_id", "species", "pCO2_groups", *RATIOS).checkpoint()
    return nearest_samples_of(community_of(samples))


def landmarks_of(items: DataFrame, m: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Ids and features of ``m`` samples chosen by a seeded hash, all samples if fewer."""
    chosen = items.orderBy(F.xxhash64(F.lit(seed), "sample_id"), "sample_id").limit(m).select("sample_id", "features").collect()
    return [r.sample_id for r in chosen], np.array([r.features for r in chosen]).reshape(-1, len(RATIOS))


def landmark_ordination(community: DataFrame, m: int = LANDMARKS, seed: int = NMDS_SEED) -> DataFrame:
    """Two axes for any number of samples: ``m`` landmark samples, chosen by a seeded hash,
    are scaled among themselves, and every sample finds its place from its dissimilarities
    to them. ``landmark_stress`` is the stress of the landmarks' fit."""
    items = community.filter(F.col("features").isNotNull())
    _, landmarks = landmarks_of(items, m, seed)
    fit = scale_landmarks(landmarks, seed) if len(landmarks) else None

    def find_places(batches):
        for rows in batches:
            points = place(np.stack(rows["features"]), landmarks, fit) if len(rows) else np.empty((0, 2))
            yield rows.drop(columns="features").assign(NMDS1=points[:, 0], NMDS2=points[:, 1], landmark_stress=fit.stress)

    return items.select("sample_id", "species", "pCO2_groups", "features").mapInPandas(
        find_places, "sample_id string, species string, pCO2_groups string, NMDS1 double, NMDS2 double, landmark_stress double")


def coral_landmark_nmds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landmark ordination of every complete sample, with species and pCO2 group."""
    return landmark_ordination(community_of(samples_of(spark, base_dir)))


def full_ordination(community: DataFrame, seed: int = NMDS_SEED) -> tuple[DataFrame, list[float]]:
    """Two axes for all samples, fitted together: the landmark ordination is where the fit starts.

    Also returns the stress of the start and after each step."""
    items = community.filter(F.col("features").isNotNull()).checkpoint()
    start = landmark_ordination(items, seed=seed).select("sample_id", F.col("NMDS1").alias("x"), F.col("NMDS2").alias("y"))
    placed, stresses = refine_ordination(items.join(start, "sample_id").select(F.col("sample_id").alias("id"), "features", "x", "y"), seed)
    points = placed.select(F.col("id").alias("sample_id"), F.col("x").alias("NMDS1"), F.col("y").alias("NMDS2"))
    return items.select("sample_id", "species", "pCO2_groups").join(points, "sample_id"), stresses


def write_ordination(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Job: write the ordination of all samples (``points``) and the stress after each step of its fit (``steps``)."""
    checkpoint_root(spark)
    points, stresses = full_ordination(community_of(samples_of(spark, base_dir)))
    steps = spark.createDataFrame(list(enumerate(stresses)), "step int, stress double").coalesce(1)
    return write_tables({"points": points, "steps": steps}, work_path(spark, base_dir, "ordination"))


def coral_ordination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two ordination axes of every complete sample, with species and pCO2 group."""
    return write_ordination(spark, base_dir)["points"]


def coral_ordination_stress_by_iteration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stress of the landmark ordination (step 0) and after each step of the fit to all samples."""
    return write_ordination(spark, base_dir)["steps"]


def monotone_distances(pairs: DataFrame, size: int | None = None) -> DataFrame:
    """Add ``fitted``, the least-squares non-decreasing fit of ``distance`` in the order of
    (dissimilarity, distance)."""
    rest = [c for c in pairs.columns if c not in ("dissimilarity", "distance")]
    return monotone_fit(pairs, ["dissimilarity", "distance", *rest], "distance", size=size)


def stress_of() -> Column:
    """Aggregate: Kruskal's stress of ``distance`` against ``fitted``."""
    return F.sqrt(F.try_divide(F.sum((F.col("distance") - F.col("fitted")) ** 2), F.sum(F.col("distance") ** 2)))


def landmark_pairs(community: DataFrame, m: int = LANDMARKS, seed: int = NMDS_SEED) -> DataFrame:
    """Every sample against every landmark but itself: Bray-Curtis dissimilarity and distance in the ordination."""
    items = community.filter(F.col("features").isNotNull()).select("sample_id", "features")
    ids, landmarks = landmarks_of(items, m, seed)
    fit = scale_landmarks(landmarks, seed) if ids else None
    points = place(landmarks, landmarks, fit) if ids else None

    def compare(batches):
        for rows in (batch[at: at + SAMPLES_AT_ONCE] for batch in batches for at in range(0, len(batch), SAMPLES_AT_ONCE)):
            features = np.stack(rows["features"])
            step = place(features, landmarks, fit)[:, None] - points[None]
            pairs = pd.DataFrame({
                "sample_id": np.repeat(rows["sample_id"].to_numpy(), len(ids)), "landmark_id": np.tile(np.array(ids, object), len(rows)),
                "dissimilarity": bray_curtis_matrix(features, landmarks).ravel(), "distance": np.hypot(step[..., 0], step[..., 1]).ravel(),
            })
            yield pairs[(pairs["sample_id"] != pairs["landmark_id"]) & pairs["dissimilarity"].notna()]

    return items.mapInPandas(compare, "sample_id string, landmark_id string, dissimilarity double, distance double")


def coral_landmark_shepard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: dissimilarity, ordination distance and monotone fit of every sample and landmark.

    The stress over all these pairs is written beside them, as table ``stress``."""
    path = work_path(spark, base_dir, "landmark_shepard")
    pairs = monotone_distances(landmark_pairs(community_of(samples_of(spark, base_dir))).checkpoint()).checkpoint()
    pairs = pairs.select("sample_id", "landmark_id", "dissimilarity", "distance", "fitted")
    return write_tables({"pairs": pairs, "stress": pairs.agg(stress_of().alias("stress"))}, path)["pairs"]


def shepard_of(community: DataFrame) -> DataFrame:
    """Shepard diagnostics of the stand-in configuration (first two transformed
    values) against the dissimilarities: n_pairs, stress, fit_nonmetric, fit_linear.

    Both numbers of a pair come from its features, so pairs are sorted without names."""
    items = community.filter(F.col("features").isNotNull()).select("sample_id", "features")
    n, pairs = items.count(), all_pairs(items, "sample_id")
    steps = [F.col("a_features")[k] - F.col("b_features")[k] for k in (0, 1)]
    p = pairs.select(bray_curtis("a_features", "b_features").alias("dissimilarity"), F.sqrt(steps[0] ** 2 + steps[1] ** 2).alias("distance"))
    p = p.filter(F.col("dissimilarity").isNotNull())
    agg = monotone_distances(p, n * (n - 1) // 2).agg(
        F.count(F.lit(1)).cast("long").alias("n_pairs"), stress_of().alias("stress"),
        F.var_pop("distance").alias("_vd"), F.var_pop("fitted").alias("_vh"), F.covar_pop("distance", "fitted").alias("_cdh"),
    )
    stress = F.col("stress")
    return agg.select(
        "n_pairs", "stress", (1 - stress * stress).alias("fit_nonmetric"),
        F.when((F.col("_vd") > 0) & (F.col("_vh") > 0), F.col("_cdh") ** 2 / (F.col("_vd") * F.col("_vh"))).alias("fit_linear"),
    )


def coral_shepard_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stress and goodness of fit of a 2-D configuration against the dissimilarities."""
    return shepard_of(community_of(samples_of(spark, base_dir)))


def genus_vectors(samples: DataFrame) -> DataFrame:
    return complete_ratios(samples).select("sample_id", "genus", F.array(*[F.col(r) for r in RATIOS]).alias("features"))


def genus_pca_of(samples: DataFrame) -> DataFrame:
    spec = grouped_pca(genus_vectors(samples), "features", len(RATIOS), ["genus"], axes="n_minus_1")
    spec = spec.filter(F.col("total_variance") > 0)
    dims = intrinsic_dimension(spec, ["genus"], VARIANCE_THRESHOLD)
    return join_null_safe(spec, dims, ["genus"])


def coral_genus_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genus: explained share of each principal axis and the intrinsic dimension."""
    g = genus_pca_of(samples_of(spark, base_dir))
    return g.select("genus", "n", "axis", "eigenvalue", "share", "cum_share", "dimension")


def genus_scores(samples: DataFrame, axes: int) -> DataFrame:
    """Centred scores of each complete sample on the first ``axes`` axes of its genus,
    for genera that have at least that many axes."""
    spec = genus_pca_of(samples)
    per = spec.filter(F.col("axis") <= axes).groupBy("genus").agg(
        F.first("mean").alias("mean"), F.sort_array(F.collect_list(F.struct("axis", "loading"))).alias("_load")
    ).filter(F.size("_load") == axes)
    v = join_null_safe(genus_vectors(samples), per, ["genus"])
    d = len(RATIOS)
    centred = [F.col("features")[i] - F.col("mean")[i] for i in range(d)]
    scores = []
    for a in range(axes):
        w = F.col("_load")[a]["loading"]
        s = centred[0] * w[0]
        for i in range(1, d):
            s = s + centred[i] * w[i]
        scores.append(s.alias(f"pc{a + 1}"))
    return v.select("sample_id", "genus", *scores)


def coral_genus_pca_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complete sample projected on the first two axes of its own genus."""
    return genus_scores(samples_of(spark, base_dir), 2).select("sample_id", "genus", "pc1", "pc2")


def coral_genus_axis_extents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genus, max minus min of the centred scores on the first three axes."""
    s = genus_scores(samples_of(spark, base_dir), 3)
    return s.groupBy("genus").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        *[(F.max(f"pc{k}") - F.min(f"pc{k}")).alias(f"extent_{k}") for k in (1, 2, 3)],
    )


def genus_geometry_of(samples: DataFrame) -> DataFrame:
    v = genus_vectors(samples)
    d = len(RATIOS)
    means = v.groupBy("genus").agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(d)])
    j = join_null_safe(v, means, ["genus"])
    sq = None
    for i in range(d):
        t = (F.col("features")[i] - F.col(f"m{i}")) ** 2
        sq = t if sq is None else sq + t
    stats = j.select("genus", "n", *[f"m{i}" for i in range(d)], F.sqrt(sq).alias("radius")).groupBy("genus").agg(
        F.first("n").alias("n"), *[F.first(f"m{i}").alias(f"m{i}") for i in range(d)],
        F.avg("radius").alias("rm"), F.stddev_pop("radius").alias("rs"),
    )
    rm, rs = round_half_away("rm", 4), round_half_away("rs", 4)
    return stats.select(
        "genus", F.col("n").cast("long"), F.array(*[F.col(f"m{i}") for i in range(d)]).alias("centre"),
        rm.alias("radius_mean"), rs.alias("radius_std"), F.when(rm != 0, rs / rm).alias("radius_ratio"),
    )


def coral_genus_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genus: size, centre and spread of the seven ratios around the centre."""
    return genus_geometry_of(samples_of(spark, base_dir))


def coral_element_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric profile of each element ratio across all samples."""
    long = long_ratios(samples_of(spark, base_dir), [])
    return describe_long(long, "element", "value")


# --------------------------------------------------------------------------- oracle SQL


def _clean_sql() -> str:
    cols = []
    for c in ALL_COLUMNS:
        if c in TEXT_COLUMNS:
            cols.append(f"trim({c}) AS {c}")
        elif c == "pCO2_groups":
            cols.append(f"lower(trim({c})) AS {c}")
        else:
            cols.append(f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}")
    return f"""t AS (SELECT DISTINCT {', '.join(cols)} FROM coral_samples),
one AS (SELECT sample_id FROM t GROUP BY sample_id HAVING count(*) = 1),
samples AS (SELECT t.* FROM t JOIN one ON t.sample_id IS NOT DISTINCT FROM one.sample_id)"""


SAMPLES_CTES = _clean_sql()
CORAL_INGEST_SQL = f"WITH {SAMPLES_CTES}\nSELECT * FROM samples"
CORAL_ELEMENT_DESCRIBE_SQL = f"WITH {SAMPLES_CTES},\nv AS (" + " UNION ALL ".join(
    f"SELECT '{r}' AS element, {r} AS value FROM samples" for r in RATIOS
) + """)
SELECT element, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS max
FROM v WHERE value IS NOT NULL GROUP BY element"""
_COMPLETE = " AND ".join(f"{r} IS NOT NULL" for r in RATIOS)
_GEN_MEAN = ", ".join(f"avg({r}) AS m{i}" for i, r in enumerate(RATIOS))
_RADIUS = " + ".join(f"pow(s.{r} - g.m{i}, 2)" for i, r in enumerate(RATIOS))
CORAL_GENUS_GEOMETRY_SQL = f"""WITH {SAMPLES_CTES},
c AS (SELECT * FROM samples WHERE {_COMPLETE}),
g AS (SELECT genus, count(*) AS n, {_GEN_MEAN} FROM c GROUP BY genus),
r AS (SELECT s.genus, sqrt({_RADIUS}) AS radius FROM c s JOIN g ON s.genus IS NOT DISTINCT FROM g.genus),
st AS (SELECT genus, round(avg(radius), 4) AS rm, round(stddev_pop(radius), 4) AS rs FROM r GROUP BY genus)
SELECT g.genus, CAST(g.n AS BIGINT) AS n, [{', '.join(f'g.m{i}' for i in range(len(RATIOS)))}] AS centre,
    st.rm AS radius_mean, st.rs AS radius_std, CASE WHEN st.rm <> 0 THEN st.rs / st.rm END AS radius_ratio
FROM g JOIN st ON g.genus IS NOT DISTINCT FROM st.genus"""


def _community_sql() -> str:
    n = len(RATIOS)
    neg = " OR ".join(f"{r} < 0" for r in RATIOS)
    top = "greatest(" + ", ".join(f"max({r})" for r in RATIOS) + ")"
    v = [f"CASE WHEN m.top > {SQRT_ABOVE} THEN sqrt({r}) ELSE {r} END AS v{i}" for i, r in enumerate(RATIOS)]
    cmax = ", ".join(f"max(v{i}) AS c{i}" for i in range(n))
    w = [f"CASE WHEN cm.top2 > {WISCONSIN_ABOVE} THEN (CASE WHEN cm.c{i} > 0 THEN s.v{i} / cm.c{i} ELSE 0 END) ELSE s.v{i} END AS w{i}"
         for i in range(n)]
    tot = " + ".join(f"w{i}" for i in range(n))
    return f"""{SAMPLES_CTES},
base AS (SELECT * FROM samples WHERE species IS NOT NULL AND pCO2_groups IS NOT NULL AND {_COMPLETE}),
good AS (SELECT * FROM base WHERE NOT ({neg})),
m AS (SELECT {top} AS top FROM good),
s AS (SELECT g.sample_id, g.species, g.pCO2_groups, {', '.join(v)} FROM good g, m),
cm AS (SELECT {cmax}, (SELECT CASE WHEN top > {SQRT_ABOVE} THEN sqrt(top) ELSE top END FROM m) AS top2 FROM s),
w AS (SELECT s.sample_id, s.species, s.pCO2_groups, cm.top2, {', '.join(w)} FROM s, cm),
community AS (SELECT sample_id, species, pCO2_groups, CASE WHEN top2 > {WISCONSIN_ABOVE}
    THEN CASE WHEN ({tot}) <> 0 THEN [{', '.join(f'w{i} / ({tot})' for i in range(n))}] END
    ELSE [{', '.join(f'w{i}' for i in range(n))}] END AS features FROM w)"""


COMMUNITY_CTES = _community_sql()
CORAL_COMMUNITY_TRANSFORM_SQL = f"WITH {COMMUNITY_CTES}\nSELECT * FROM community"
_BC_NUM = " + ".join(f"abs(a.features[{i + 1}] - b.features[{i + 1}])" for i in range(len(RATIOS)))
_BC_DEN = " + ".join(f"(a.features[{i + 1}] + b.features[{i + 1}])" for i in range(len(RATIOS)))
CORAL_BRAY_CURTIS_PAIRS_SQL = f"""WITH {COMMUNITY_CTES},
c AS (SELECT sample_id, features FROM community WHERE features IS NOT NULL)
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, CASE WHEN ({_BC_DEN}) <> 0 THEN ({_BC_NUM}) / ({_BC_DEN}) END AS dissimilarity
FROM c a JOIN c b ON a.sample_id < b.sample_id"""
