"""Deformation of the crust from the velocities of GPS stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.geo import EARTH_RADIUS_KM
from lodestar.plans.gps import GPS_VELOCITY_INGEST_SQL, stations_of

#: Nanostrain per year in one cm per year and km.
NANOSTRAIN = 1e4
#: Stations whose scatter across their main line is below this share of the squared scatter along it lie on a line.
ON_LINE = 1e-13


def strain_cells(stations: DataFrame) -> DataFrame:
    """Strain rates and rotation of each one-degree cell, from the plane fitted to its stations' velocities.

    Of several solutions of a station the one with the greatest label counts. The sums that the
    fits need come from one aggregation; stations on one line leave a cell without rates."""
    latest = stations.groupBy("sta").agg(F.max_by(F.struct("lon", "lat", "ve", "vn"), "label").alias("s")).select("s.*").dropna()
    placed = latest.withColumns({"cell_lon": F.floor("lon").cast("int"), "cell_lat": F.floor("lat").cast("int")})
    middle = F.radians(F.col("cell_lat") + 0.5)
    placed = placed.withColumns({
        "x": EARTH_RADIUS_KM * F.cos(middle) * F.radians(F.col("lon") - F.col("cell_lon") - 0.5),
        "y": EARTH_RADIUS_KM * F.radians(F.col("lat") - F.col("cell_lat") - 0.5),
    })
    pairs = ["xx", "yy", "xy"]
    sums = placed.groupBy("cell_lon", "cell_lat").agg(
        F.count("*").alias("n_stations"), *[F.covar_pop(a, b).alias(a + b) for a, b in pairs],
        *[F.covar_pop(a, v).alias(a + v) for a in "xy" for v in ("ve", "vn")])
    xx, yy, xy = map(F.col, pairs)
    area = xx * yy - xy * xy
    spans = (F.col("n_stations") >= 3) & (area > ON_LINE * (xx + yy) * (xx + yy))

    def slope(velocity: str, axis: str) -> Column:
        own, other, spread = (axis, "y", yy) if axis == "x" else (axis, "x", xx)
        return F.when(spans, NANOSTRAIN * (F.col(own + velocity) * spread - F.col(other + velocity) * xy) / area)

    east, north = slope("ve", "x"), slope("vn", "y")
    return sums.select(
        "cell_lon", "cell_lat", "n_stations", east.alias("e_east"), north.alias("e_north"),
        ((slope("ve", "y") + slope("vn", "x")) / 2).alias("e_shear"), ((slope("vn", "x") - slope("ve", "y")) / 2).alias("rotation"),
        (east + north).alias("dilatation"))


def gps_strain_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the crust deforms in each one-degree cell with a GPS station."""
    return strain_cells(stations_of(spark, base_dir))


# Slopes of both velocities by the rule of Cramer over sums of plain deviations.
GPS_STRAIN_CELLS_SQL = f"""WITH stations AS ({GPS_VELOCITY_INGEST_SQL}),
latest AS (SELECT * FROM stations QUALIFY row_number() OVER (PARTITION BY sta ORDER BY label DESC) = 1),
placed AS (SELECT CAST(floor(lon) AS INTEGER) AS cell_lon, CAST(floor(lat) AS INTEGER) AS cell_lat, ve, vn,
        {EARTH_RADIUS_KM} * cos(radians(floor(lat) + 0.5)) * radians(lon - floor(lon) - 0.5) AS x,
        {EARTH_RADIUS_KM} * radians(lat - floor(lat) - 0.5) AS y
    FROM latest WHERE lon IS NOT NULL AND lat IS NOT NULL AND ve IS NOT NULL AND vn IS NOT NULL),
centred AS (SELECT cell_lon, cell_lat, ve, vn, x - avg(x) OVER w AS x, y - avg(y) OVER w AS y
    FROM placed WINDOW w AS (PARTITION BY cell_lon, cell_lat)),
sums AS (SELECT cell_lon, cell_lat, count(*) AS n, sum(x * x) AS xx, sum(y * y) AS yy, sum(x * y) AS xy,
        sum(x * ve) AS xe, sum(y * ve) AS ye, sum(x * vn) AS xn, sum(y * vn) AS yn FROM centred GROUP BY ALL),
slopes AS (SELECT *, CASE WHEN n >= 3 AND xx * yy - xy * xy > {ON_LINE} * (xx + yy) * (xx + yy) THEN {NANOSTRAIN} / (xx * yy - xy * xy) END AS f FROM sums)
SELECT cell_lon, cell_lat, CAST(n AS BIGINT) AS n_stations, f * (xe * yy - ye * xy) AS e_east, f * (yn * xx - xn * xy) AS e_north,
    f * (ye * xx - xe * xy + xn * yy - yn * xy) / 2 AS e_shear, f * (xn * yy - yn * xy - ye * xx + xe * xy) / 2 AS rotation,
    f * (xe * yy - ye * xy + yn * xx - xn * xy) AS dilatation
FROM slopes"""
