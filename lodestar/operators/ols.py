"""Grouped simple linear regression with two-sided t-test p-values.

Spark's ``regr_*`` aggregates give, per group and in one pass with map-side partial
aggregation, the centred sums Sxx, Syy, Sxy and the count. The fit follows in closed
form as column arithmetic. Only the p-value needs the Student t distribution, which
Spark lacks: it is computed by an Arrow-batched pandas UDF on the aggregated rows
(one row per group), from the regularised incomplete beta function.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


#: Levels of the continued fraction; it settles after about the root of the degrees of freedom.
LEVELS = 40


def _fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function (DLMF 8.17.22), from its last level up."""
    value = np.ones_like(x)
    for k in range(LEVELS + 4 * int(np.sqrt(np.max(a + b, initial=1.0))), 0, -1):
        m = k // 2
        if k % 2:
            step = -(a + m) * (a + b + m) / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            step = m * (b - m) / ((a + 2 * m - 1) * (a + 2 * m))
        value = 1 + step * x / value
    return 1 / value


def t_two_sided_p(t, df) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom, for whole arrays.

    This is the regularised incomplete beta function of df / (df + t^2) with parameters
    df/2 and 1/2. The fraction converges fast below the mean; above it, the complement is
    used. NaN, or no degree of freedom, gives NaN.
    """
    t, df = np.broadcast_arrays(np.asarray(t, float), np.asarray(df, float))
    result = np.where(np.isnan(t) | ~(df > 0), np.nan, np.where(np.isinf(t), 0.0, 1.0))
    known = np.isfinite(t) & (df > 0) & (t != 0)
    a, square = df[known] / 2, t[known] ** 2
    x, rest = 2 * a / (2 * a + square), square / (2 * a + square)
    log_beta = np.array([math.lgamma(v) + math.lgamma(0.5) - math.lgamma(v + 0.5) for v in a])
    front = np.exp(a * np.log(x) + 0.5 * np.log(rest) - log_beta)
    half, low = np.full_like(a, 0.5), x < (a + 1) / (a + 2.5)
    p = np.empty_like(a)
    p[low] = front[low] / a[low] * _fraction(a[low], half[low], x[low])
    p[~low] = 1 - 2 * front[~low] * _fraction(half[~low], a[~low], rest[~low])
    result[known] = p
    return result


@pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(t_two_sided_p(t.to_numpy(float), df.to_numpy(float)), index=t.index)


def t_test_p(t, df) -> Column:
    """Two-sided p-value of a t statistic (NULL for NULL input)."""
    out = _t_p_udf(t, df)
    return F.when(F.isnan(out), F.lit(None).cast("double")).otherwise(out)


def grouped_ols(df: DataFrame, x: str, y: str, by: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Per group over rows with non-NULL x and y: n, slope, intercept, r2, t_value and
    p_value of the slope (two-sided, n - 2 degrees of freedom).

    slope and intercept are NULL when x is constant; r2 also when y is constant;
    t_value and p_value are NULL for n < 3 or constant x; when every residual is 0
    the t value is NULL and the p-value 0. ``extra`` aggregates are computed in the
    same pass and kept after the key columns."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("_sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("_syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("_sxy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        *(extra or []),
    )
    extra_names = [c for c in g.columns if c not in set(by) | {"n", "_sxx", "_syy", "_sxy", "_mx", "_my"}]
    sxx, syy, sxy, n = F.col("_sxx"), F.col("_syy"), F.col("_sxy"), F.col("n")
    # Relative tolerance below which a centred sum of squares is rounding noise.
    tiny = 1e-12
    x_varies = sxx > tiny * (F.col("_mx") * F.col("_mx") * n + F.lit(1e-300))
    slope = F.when(x_varies, F.try_divide(sxy, sxx))
    intercept = F.col("_my") - slope * F.col("_mx")
    y_varies = syy > tiny * (F.col("_my") * F.col("_my") * n + F.lit(1e-300))
    r2 = F.when(x_varies & y_varies, F.least(F.lit(1.0), F.try_divide(sxy * sxy, sxx * syy)))
    sse = F.greatest(F.lit(0.0), syy - F.coalesce(F.try_divide(sxy * sxy, sxx), F.lit(0.0)))
    resid_zero = sse <= tiny * F.greatest(syy, F.lit(1e-300))
    se = F.sqrt(F.try_divide(F.try_divide(sse, (n - 2).cast("double")), sxx))
    testable = x_varies & (n >= 3)
    t_val = F.when(testable & ~resid_zero, F.try_divide(slope, se))
    out = g.select(*by, *extra_names, n.cast("long").alias("n"), slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"),
                   t_val.alias("t_value"), testable.alias("_testable"), resid_zero.alias("_rz"))
    p = F.when(F.col("_testable") & F.col("_rz"), F.lit(0.0)).when(
        F.col("_testable"), t_test_p(F.col("t_value"), (F.col("n") - 2).cast("double"))
    )
    return out.withColumn("p_value", p).drop("_testable", "_rz")
