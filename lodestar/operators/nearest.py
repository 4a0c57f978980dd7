"""Exact nearest-point joins on the sphere and on the WGS84 ellipsoid.

Both sides become points on the unit sphere. The right side is sorted into a tree of
cubes: large ones, smaller ones inside them, and at last the points. Each cube keeps the
tight box around its points, which gives the least and the greatest distance that any of
them can have. Every left row starts with all large cubes, drops those whose least
distance is above the best greatest distance, and goes on with the cubes inside the others.

The number of large cubes is bounded by the sphere's surface, whatever the tables hold,
and each level is one equi-join on the cube. So a far point costs about as much as a near
one, and no level pairs all rows with all points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.geo import EARTH_RADIUS_KM, ELLIPSOID_SPHERE_SLACK, geodesic_km, great_circle_km, unit_vector
from lodestar.sources.sinks import checkpoint_root

#: Side of the largest cubes, and how many times smaller those of the next level are.
LARGEST, SHRINK = 0.5, 5
#: Points that a smallest cube holds, about.
POINTS = 8
AXES = "xyz"


def _levels(right: DataFrame) -> int:
    """Levels of cubes that the right side needs, from its number of points and their extent."""
    r = right.agg(F.count("*").alias("n"), *[(F.max(f"_r{a}") - F.min(f"_r{a}")).alias(a) for a in AXES]).first()
    if not r.n:
        return 1
    side = max(r.x, r.y, r.z) * math.sqrt(POINTS / r.n)
    return max(1, 1 + math.ceil(math.log(LARGEST / max(side, 1e-6)) / math.log(SHRINK)))


def _cube(level: int) -> Column:
    """The cube of a right point at a level."""
    return F.struct(*[F.floor(F.col(f"_r{a}") * (SHRINK**level / LARGEST)).alias(a) for a in AXES])


def _bounds() -> tuple[Column, Column]:
    """Least and greatest squared distance of a left point from the box of a cube."""
    least, most = F.lit(0.0), F.lit(0.0)
    for a in AXES:
        below, above = F.col(f"_low.{a}") - F.col(f"_l{a}"), F.col(f"_l{a}") - F.col(f"_high.{a}")
        least += F.pow(F.greatest(below, above, F.lit(0.0)), 2)
        most += F.pow(F.greatest(F.abs(below), F.abs(above)), 2)
    return least, most


def _nearest(
    left: DataFrame, right: DataFrame, left_lon: str, left_lat: str, right_lon: str, right_lat: str,
    right_cols: list[str], tiebreak: list[str], dist_col: str, left_key: list[str] | None, distance, slack: float,
) -> DataFrame:
    """The join for a distance that differs from the spherical one by less than the factor ``slack``."""
    checkpoint_root(left.sparkSession)
    if left_key:
        tagged = left.withColumn("_lid", F.struct(*left_key))
    else:
        tagged = left.withColumn("_lid", F.monotonically_increasing_id()).checkpoint()
    points = tagged.where(F.col(left_lon).isNotNull() & F.col(left_lat).isNotNull())
    points = points.select("_lid", F.col(left_lon).alias("_llon"), F.col(left_lat).alias("_llat"))
    points = points.select("*", *[v.alias(f"_l{a}") for a, v in zip(AXES, unit_vector("_llon", "_llat"))])
    nodes = right.where(F.col(right_lon).isNotNull() & F.col(right_lat).isNotNull())
    nodes = nodes.select(*right_cols, F.col(right_lon).alias("_rlon"), F.col(right_lat).alias("_rlat"))
    nodes = nodes.select("*", *[v.alias(f"_r{a}") for a, v in zip(AXES, unit_vector("_rlon", "_rlat"))]).checkpoint()

    levels = _levels(nodes)
    of_row = Window.partitionBy("_lid")
    found = points
    for level in range(levels):
        low = F.struct(*[F.min(f"_r{a}").alias(a) for a in AXES]).alias("_low")
        high = F.struct(*[F.max(f"_r{a}").alias(a) for a in AXES]).alias("_high")
        parent = _cube(level - 1) if level else F.lit(0)
        cubes = nodes.groupBy(parent.alias("_parent"), _cube(level).alias("_cube")).agg(low, high)
        if level:
            found = found.withColumnRenamed("_cube", "_parent").join(cubes, "_parent")
        else:
            # The sphere touches at most 125 of the largest cubes, whatever the tables hold.
            found = found.withColumn("_parent", F.lit(0)).join(F.broadcast(cubes), "_parent")
        least, most = _bounds()
        found = found.withColumns({"_least": least, "_most": F.min(most).over(of_row)})
        found = found.where(F.col("_least") <= F.col("_most") * slack**2 + 1e-15).select(*points.columns, "_cube")
    pairs = found.join(nodes.withColumn("_cube", _cube(levels - 1)), "_cube")
    chord = sum((F.pow(F.col(f"_l{a}") - F.col(f"_r{a}"), 2) for a in AXES), F.lit(0.0))
    if slack > 1:
        pairs = pairs.withColumn("_chord", chord).withColumn("_best", F.min("_chord").over(of_row))
        pairs = pairs.where(F.col("_chord") <= F.col("_best") * slack**2 + 1e-15)
    # Distances that are not known come last; a filter here would compute each distance twice.
    pairs = pairs.withColumn(dist_col, F.coalesce(distance("_llon", "_llat", "_rlon", "_rlat"), F.lit(math.inf)))
    order = [dist_col, *tiebreak, *(c for c in right_cols if c not in tiebreak)]
    best = pairs.groupBy("_lid").agg(F.min(F.struct(*order)).alias("_best")).select("_lid", "_best.*").where(F.col(dist_col) < math.inf)
    return tagged.join(best, "_lid", "left").drop("_lid")


def nearest_on_sphere(
    left: DataFrame, right: DataFrame, left_lon: str, left_lat: str, right_lon: str, right_lat: str,
    right_cols: list[str], tiebreak: list[str], dist_col: str = "dist_km", left_key: list[str] | None = None,
) -> DataFrame:
    """Every left row with the columns ``right_cols`` of its nearest right point by
    great-circle distance (``dist_col``, km). Ties go to the least ``tiebreak`` tuple. Left
    rows with NULL coordinates, or an empty right side, get NULLs.

    ``right_cols`` must include ``tiebreak``; right rows with NULL coordinates are ignored.
    ``left_key`` names columns that identify a left row; without it the rows are numbered
    and checkpointed so the numbering is stable."""
    return _nearest(left, right, left_lon, left_lat, right_lon, right_lat, right_cols, tiebreak, dist_col, left_key,
                    lambda *p: great_circle_km(*p, EARTH_RADIUS_KM), 1.0)


def nearest_on_ellipsoid(
    left: DataFrame, right: DataFrame, left_lon: str, left_lat: str, right_lon: str, right_lat: str,
    right_cols: list[str], tiebreak: list[str], dist_col: str = "geo_km", left_key: list[str] | None = None,
) -> DataFrame:
    """The same by distance on the WGS84 ellipsoid. It differs from the spherical distance by
    less than the factor ``ELLIPSOID_SPHERE_SLACK``, so only points that near to the best
    spherical match are measured with Vincenty's formula."""
    return _nearest(left, right, left_lon, left_lat, right_lon, right_lat, right_cols, tiebreak, dist_col, left_key,
                    geodesic_km, ELLIPSOID_SPHERE_SLACK)
