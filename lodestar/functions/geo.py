"""Geodesy and vector-geometry Column expressions, all evaluated on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.numeric import col_of

# Mean Earth radius used for great-circle distances, in km.
EARTH_RADIUS_KM = 6371.010
# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563


def great_circle_km(lon1, lat1, lon2, lat2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance on a sphere, with the ``asin`` argument clamped to 1; NULL if a coordinate is."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # least() alone would take 1 for a NULL.
    return F.when(a.isNotNull(), F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a))))


def unit_vector(lon, lat) -> tuple[Column, Column, Column]:
    """Cartesian unit vector (x, y, z) of a lon/lat position in degrees."""
    lo, la = F.radians(col_of(lon)), F.radians(col_of(lat))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def slip_vector(strike, dip, rake) -> Column:
    """Unit slip vector of a fault plane (degrees in) as struct(east, north, up)."""
    s, d, r = F.radians(col_of(strike)), F.radians(col_of(dip)), F.radians(col_of(rake))
    east = F.cos(r) * F.sin(s) - F.sin(r) * F.cos(s) * F.cos(d)
    north = F.cos(r) * F.cos(s) + F.sin(r) * F.sin(s) * F.cos(d)
    up = F.sin(r) * F.sin(d)
    return F.struct(east.alias("east"), north.alias("north"), up.alias("up"))


def signed_azimuth(east, north) -> Column:
    """Angle in degrees clockwise from north to (east, north), in (-180, 180];
    NULL for the zero vector."""
    e, n = col_of(east), col_of(north)
    az = F.degrees(F.atan2(e, n))
    az = F.when(az == -180.0, F.lit(180.0)).otherwise(az)
    return F.when((e == 0) & (n == 0), F.lit(None).cast("double")).otherwise(az)


def bearing_360(east, north) -> Column:
    """Bearing clockwise from north in [0, 360); NULL for the zero vector."""
    e, n = col_of(east), col_of(north)
    az = F.pmod(F.degrees(F.atan2(e, n)), F.lit(360.0))
    az = F.when(az >= 360.0, az - 360.0).otherwise(az)
    return F.when((e == 0) & (n == 0), F.lit(None).cast("double")).otherwise(az)


def trench_components(east, north, strike) -> tuple[Column, Column]:
    """Velocity parallel and perpendicular to a trench of the given strike (degrees):
    with s = strike - 180, parallel = e sin s + n cos s, perpendicular = n sin s - e cos s."""
    s = F.radians(col_of(strike) - 180.0)
    e, n = col_of(east), col_of(north)
    return e * F.sin(s) + n * F.cos(s), n * F.sin(s) - e * F.cos(s)


def convergence_components(east, north, azimuth) -> tuple[Column, Column]:
    """Velocity parallel and perpendicular to a plate-convergence azimuth (degrees):
    parallel = e sin p + n cos p, perpendicular = e cos p - n sin p."""
    p = F.radians(col_of(azimuth))
    e, n = col_of(east), col_of(north)
    return e * F.sin(p) + n * F.cos(p), e * F.cos(p) - n * F.sin(p)


def _with(name: str, value: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` stands for ``value``, computed once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"


# One step of Vincenty's inverse formula, from state s to the next. p holds the difference in
# longitude and the sine and cosine of both reduced latitudes; lam is the longitude on the
# auxiliary sphere, to which the rest of the state belongs but for its successor.
_STEP = _with(
    "x", "struct(sin(s.lam) AS sin, cos(s.lam) AS cos)", _with(
        "y", """struct(sqrt(pow(p.cos2 * x.sin, 2) + pow(p.cos1 * p.sin2 - p.sin1 * p.cos2 * x.cos, 2)) AS sin,
                p.sin1 * p.sin2 + p.cos1 * p.cos2 * x.cos AS cos)""", _with(
            "alpha", "CASE WHEN y.sin = 0 THEN 0D ELSE p.cos1 * p.cos2 * x.sin / y.sin END", _with(
                "z", f"""struct(1 - alpha * alpha AS cos2_alpha, atan2(y.sin, y.cos) AS sigma,
                    CASE WHEN abs(alpha) = 1 THEN 0D ELSE y.cos - 2 * p.sin1 * p.sin2 / (1 - alpha * alpha) END AS mid,
                    {WGS84_F}D / 16 * (1 - alpha * alpha) * (4 + {WGS84_F}D * (4 - 3 * (1 - alpha * alpha))) AS c)""",
                f"""struct(p.lon + (1 - z.c) * {WGS84_F}D * alpha * (z.sigma + z.c * y.sin * (z.mid + z.c * y.cos * (2 * z.mid * z.mid - 1))) AS lam,
                    s.lam AS before, y.sin AS sin, y.cos AS cos, z.sigma AS sigma, z.cos2_alpha AS cos2_alpha, z.mid AS mid)""")))
)
_SETTLED = "abs(s.lam - s.before) < 1e-12D"
_POLAR = (1 - WGS84_F) * WGS84_A
# Length in km of a settled arc.
_LENGTH = _with(
    "u", f"s.cos2_alpha * {WGS84_A**2 / _POLAR**2 - 1}D", _with(
        "b", "u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))",
        f"""{_POLAR / 1000}D * (1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))) * (s.sigma - b * s.sin * (s.mid + b / 4 * (
            s.cos * (2 * s.mid * s.mid - 1) - b / 6 * s.mid * (4 * s.sin * s.sin - 3) * (4 * s.mid * s.mid - 3))))""")
)


def geodesic_km(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Distance in km on the WGS84 ellipsoid (Vincenty) between positions in the named columns;
    NULL when one is NULL, or for points so near to antipodes that the formula does not settle
    within 200 steps.

    Written as SQL text, which Spark reads in one go: the same formula put together from
    Column objects takes seconds to build."""
    def loop(start: str, steps: int) -> str:
        return f"aggregate(sequence(1, {steps}), {start}, (s, i) -> CASE WHEN {_SETTLED} THEN s ELSE {_STEP} END)"

    first, second = [f"atan({1 - WGS84_F}D * tan(radians({lat})))" for lat in (lat1, lat2)]
    places = f"""struct(radians({lon2}) - radians({lon1}) AS lon, sin({first}) AS sin1, cos({first}) AS cos1,
        sin({second}) AS sin2, cos({second}) AS cos2)"""
    start = "struct(p.lon AS lam, double('inf') AS before, 0D AS sin, 0D AS cos, 0D AS sigma, 0D AS cos2_alpha, 0D AS mid)"
    # Nearly all pairs settle within a few steps; only the others enter the long loop.
    arc = _with("s", loop(start, 8), f"CASE WHEN {_SETTLED} THEN s ELSE {loop('s', 192)} END")
    km = _with("s", arc, f"CASE WHEN {_SETTLED} THEN CASE WHEN s.sin = 0 THEN 0D ELSE {_LENGTH} END END")
    known = " AND ".join(f"{c} IS NOT NULL" for c in (lon1, lat1, lon2, lat2))
    return F.expr(f"CASE WHEN {known} THEN {_with('p', places, km)} END")


# Largest ratio between ellipsoidal and mean-sphere distance scales on WGS84 (polar
# radius of curvature over equatorial meridian radius is about 1.0101); candidates
# within this factor of the best spherical distance contain the ellipsoidal winner.
ELLIPSOID_SPHERE_SLACK = 1.02

