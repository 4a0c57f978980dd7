"""Slip partitioning: thrust-event slip vectors against the trench strike and the
plate-convergence direction.

Each thrust event gets its unit slip vector, the strike of the slab at the nearest
shallow trench node (exact great-circle nearest point), and the azimuth of the nearest
plate-motion model point on the WGS84 ellipsoid. The two obliquity angles phi and psi
then show whether slip is partitioned between trench-normal thrusting and strike-slip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.geo import signed_azimuth, slip_vector
from lodestar.functions.numeric import finite_or_null, grid_key, snap, wrap_360, wrap_strike
from lodestar.operators.nearest import nearest_on_ellipsoid, nearest_on_sphere
from lodestar.plans.catalog import latest_events, thrust_of
from lodestar.sources.sinks import checkpoint_root, work_path, write_tables
from lodestar.sources.tables import read_table

# Shallowest slab depth (km, negative down) that still counts as the trench.
TRENCH_MIN_DEPTH_KM = -10.0
# Grid step of the slab surfaces and the padding of their longitude extent, degrees.
GRID_STEP = 0.05
EXTENT_PAD = 0.5


def slab_depth_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth grid without NULL or NaN cells."""
    d = read_table(spark, base_dir, "slab_depth").select("lon", "lat", finite_or_null("depth").alias("depth"))
    return d.filter(F.col("depth").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())


def slab_strike_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strike grid without NULL or NaN cells (repeated nodes kept)."""
    s = read_table(spark, base_dir, "slab_strike").select("lon", "lat", finite_or_null("strike").alias("strike"))
    return s.filter(F.col("strike").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())


def trench_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-grid nodes at or above the trench depth."""
    return slab_depth_clean(spark, base_dir).filter(F.col("depth") >= TRENCH_MIN_DEPTH_KM)


def attach_strike(df: DataFrame, lon: str, lat: str, strike_rows: DataFrame, out: str) -> DataFrame:
    """Left join of grid strike rows on coordinates rounded to 2 places (integer keys);
    repeated strike nodes repeat the row, no match gives NULL."""
    s = strike_rows.select(grid_key("lon").alias("_kx"), grid_key("lat").alias("_ky"), F.col("strike").alias(out))
    keyed = df.withColumn("_kx", grid_key(lon)).withColumn("_ky", grid_key(lat))
    return keyed.join(s, ["_kx", "_ky"], "left").drop("_kx", "_ky")


def slab_trench_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shallow trench nodes with the slab strike at each (one row per matching strike row)."""
    return attach_strike(trench_nodes(spark, base_dir), "lon", "lat", slab_strike_clean(spark, base_dir), "strike").select(
        "lon", "lat", "depth", "strike"
    )


def plate_motion_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plate-motion points with longitudes wrapped to 0-360 and their horizontal
    components from speed and azimuth."""
    p = read_table(spark, base_dir, "plate_motion")
    az = F.radians(F.col("azimuth"))
    return p.select(
        "no", "lat", wrap_360("long").alias("lon"), "vel", "azimuth",
        (F.col("vel") * F.sin(az)).alias("check_east"),
        (F.col("vel") * F.cos(az)).alias("check_north"),
        "reference_plate",
    )


def slip_vectors_of(thrust: DataFrame) -> DataFrame:
    v = slip_vector("strike", "dip", "rake")
    return thrust.select("event_id", "strike", "dip", "rake", v.alias("_v")).select(
        "event_id", "strike", "dip", "rake", "_v.east", "_v.north", "_v.up",
        signed_azimuth("_v.east", "_v.north").alias("slip_azimuth"),
    )


def slip_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit slip vector and its horizontal azimuth for each thrust event."""
    return slip_vectors_of(thrust_of(latest_events(spark, base_dir)))


def nearest_trench(points: DataFrame, lon: str, lat: str, nodes: DataFrame, strike_rows: DataFrame,
                   key: list[str] | None = None) -> DataFrame:
    """Each point with its nearest trench node (node_lon, node_lat, trench_km) and
    the node's strike rows (``node_strike``)."""
    n = nodes.select(F.col("lon").alias("node_lon"), F.col("lat").alias("node_lat"))
    near = nearest_on_sphere(points, n, lon, lat, "node_lon", "node_lat", ["node_lon", "node_lat"], ["node_lon", "node_lat"], dist_col="trench_km",
                             left_key=key)
    return attach_strike(near, "node_lon", "node_lat", strike_rows, "node_strike")


def trench_strike_of(thrust: DataFrame, nodes: DataFrame, strike_rows: DataFrame) -> DataFrame:
    """Thrust events with their nearest trench node and the wrapped slab strike there.

    Events whose snapped longitude lies outside the trench nodes' longitude extent
    (padded by ``EXTENT_PAD``) keep NULL node columns. The extent is a one-row
    aggregate, read as two literals."""
    ev = thrust.select("event_id", wrap_360("lon").alias("_elon"), F.col("lat").alias("_elat"))
    lo, hi = nodes.agg(F.min("lon"), F.max("lon")).first()
    if lo is None:
        inside = F.lit(False)
    else:
        inside = snap("_elon", GRID_STEP).between(F.lit(lo - EXTENT_PAD), F.lit(hi + EXTENT_PAD))
    ev = ev.withColumn("_in", F.coalesce(inside, F.lit(False)))
    cand = ev.filter("_in")
    near = nearest_trench(cand, "_elon", "_elat", nodes, strike_rows, key=["event_id"])
    outside = ev.filter(~F.col("_in")).select(
        "event_id", "_elon", "_elat", "_in",
        *[F.lit(None).cast("double").alias(c) for c in ("node_lon", "node_lat", "trench_km", "node_strike")],
    )
    both = near.unionByName(outside)
    return both.select(
        "event_id", "node_lon", "node_lat", "trench_km", wrap_strike("node_strike").alias("trench_strike"),
        "_elon", "_elat",
    )


def _inputs(spark: SparkSession, base_dir: str, latest: DataFrame | None = None):
    """Thrust events (checkpointed once: every later branch reuses them instead of
    re-parsing the catalog), trench nodes and strike rows. ``latest`` has the current
    events, if the job has them already."""
    checkpoint_root(spark)
    thrust = thrust_of(latest_events(spark, base_dir) if latest is None else latest).checkpoint(eager=True)
    return thrust, trench_nodes(spark, base_dir), slab_strike_clean(spark, base_dir)


def slip_trench_strike(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each thrust event with the nearest shallow trench node and its slab strike."""
    t = trench_strike_of(*_inputs(spark, base_dir))
    return t.select("event_id", "node_lon", "node_lat", "trench_km", "trench_strike")


def plates_for_join(spark: SparkSession, base_dir: str) -> DataFrame:
    p = read_table(spark, base_dir, "plate_motion")
    return p.filter(F.col("lat").isNotNull() & F.col("long").isNotNull()).select(
        F.col("no").alias("plate_no"), F.col("lat").alias("_plat"), wrap_360("long").alias("_plon"),
        F.col("azimuth").alias("plate_azimuth"), F.col("vel").alias("plate_vel"),
    )


def plate_motion_of(trench: DataFrame, plates: DataFrame) -> DataFrame:
    """Nearest plate point on the ellipsoid for each distinct event that has a
    trench strike, joined back to every trench row (events repeated by repeated
    strike nodes are measured once)."""
    events = trench.filter(F.col("trench_strike").isNotNull()).select("event_id", "_elon", "_elat").dropDuplicates(["event_id"])
    near = nearest_on_ellipsoid(
        events, plates, "_elon", "_elat", "_plon", "_plat",
        ["plate_no", "plate_azimuth", "plate_vel"], ["plate_no"], dist_col="plate_km", left_key=["event_id"],
    ).select("event_id", "plate_no", "plate_azimuth", "plate_vel", "plate_km")
    joined = trench.join(near, "event_id", "left")
    has = F.col("trench_strike").isNotNull()
    return joined.select(
        "event_id", "trench_strike",
        *[F.when(has, F.col(c)).alias(c) for c in ("plate_no", "plate_azimuth", "plate_vel", "plate_km")],
    )


def slip_plate_motion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trench-strike row with the nearest plate-motion point on the ellipsoid."""
    t = trench_strike_of(*_inputs(spark, base_dir))
    return plate_motion_of(t, plates_for_join(spark, base_dir))


def obliquity_of(thrust: DataFrame, vectors: DataFrame, plate_rows: DataFrame) -> DataFrame:
    """phi = trench strike - slip azimuth; psi = |trench strike - plate azimuth|;
    neither is wrapped."""
    v = vectors.select("event_id", "slip_azimuth")
    joined = plate_rows.join(thrust, "event_id").join(v, "event_id")
    return joined.select(
        "event_id", "event_date", "lat", "lon", "depth", "strike", "dip", "rake", "slip_azimuth",
        "trench_strike", "plate_azimuth",
        (F.col("trench_strike") - F.col("slip_azimuth")).alias("phi"),
        F.abs(F.col("trench_strike") - F.col("plate_azimuth")).alias("psi"),
    )


def obliquity_table(spark: SparkSession, base_dir: str, latest: DataFrame | None = None) -> DataFrame:
    """The whole slip-obliquity table (lazy)."""
    thrust, nodes, strikes = _inputs(spark, base_dir, latest)
    trench = trench_strike_of(thrust, nodes, strikes).checkpoint(eager=True)
    plate_rows = plate_motion_of(trench, plates_for_join(spark, base_dir))
    return obliquity_of(thrust, slip_vectors_of(thrust), plate_rows)


def slip_obliquity(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Job: the whole slip-obliquity table from the raw catalog, grids and plate
    points, written as a table and returned."""
    path = out_path or work_path(spark, base_dir, "obliquity")
    return write_tables({"obliquity": obliquity_table(spark, base_dir)}, path)["obliquity"]


def partitioned_of(obl: DataFrame) -> DataFrame:
    """Rows whose angles indicate slip partitioning (complete rows only)."""
    phi, psi = F.col("phi"), F.col("psi")
    complete = None
    for c in obl.columns:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    keep = complete & phi.between(75, 105) & ((psi <= 80) | (psi >= 100)) & (((phi + psi) < 170) | ((phi + psi) > 190))
    return obl.filter(keep)


def partitioned_slip_events(spark: SparkSession, base_dir: str, latest: DataFrame | None = None) -> DataFrame:
    return partitioned_of(obliquity_table(spark, base_dir, latest))


def region_tags_of(obl: DataFrame) -> DataFrame:
    """Region of the (phi, psi) plane each event falls in (bounds inclusive)."""
    phi, psi = F.col("phi"), F.col("psi")
    mid = phi.between(80, 100)
    region = (
        F.when(mid & psi.between(50, 80), "partitioned_low")
        .when(mid & psi.between(100, 110), "partitioned_high")
        .otherwise("other")
    )
    return obl.select("event_id", "phi", "psi", region.alias("region"))


def obliquity_region_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_tags_of(obliquity_table(spark, base_dir))


# --------------------------------------------------------------------------- oracle SQL

SLAB_TRENCH_NODES_SQL = """WITH d AS (SELECT lon, lat, depth FROM slab_depth WHERE depth IS NOT NULL AND NOT isnan(depth) AND depth >= -10),
s AS (SELECT lon, lat, strike FROM slab_strike WHERE strike IS NOT NULL AND NOT isnan(strike))
SELECT d.lon, d.lat, d.depth, s.strike FROM d LEFT JOIN s
    ON CAST(round_even(d.lon * 100, 0) AS BIGINT) = CAST(round_even(s.lon * 100, 0) AS BIGINT)
    AND CAST(round_even(d.lat * 100, 0) AS BIGINT) = CAST(round_even(s.lat * 100, 0) AS BIGINT)"""
PLATE_MOTION_POINTS_SQL = """SELECT no, lat, CASE WHEN long < 0 THEN long + 360 ELSE long END AS lon, vel, azimuth,
    vel * sin(radians(azimuth)) AS check_east, vel * cos(radians(azimuth)) AS check_north, reference_plate
FROM plate_motion"""


def _thrust_sql() -> str:
    from lodestar.plans.catalog import THRUST_EVENTS_SQL

    return THRUST_EVENTS_SQL


_HAV = ("2 * 6371.010 * asin(least(1, sqrt(pow(sin(radians({la2} - {la1}) / 2), 2) + cos(radians({la1})) * cos(radians({la2}))"
        " * pow(sin(radians({lo2} - {lo1}) / 2), 2))))")
SLIP_TRENCH_STRIKE_SQL = _thrust_sql().replace("\nSELECT event_id, event_date", ",\nthrust AS (SELECT event_id, event_date", 1) + f"""),
nodes AS (SELECT lon, lat FROM slab_depth WHERE depth IS NOT NULL AND NOT isnan(depth) AND depth >= -10),
strikes AS (SELECT lon, lat, strike FROM slab_strike WHERE strike IS NOT NULL AND NOT isnan(strike)),
ext AS (SELECT min(lon) AS lo, max(lon) AS hi FROM nodes),
ev AS (SELECT event_id, CASE WHEN lon < 0 THEN lon + 360 ELSE lon END AS elon, lat AS elat FROM thrust),
inside AS (SELECT ev.* FROM ev, ext WHERE round_even(ev.elon / 0.05, 0) * 0.05 BETWEEN ext.lo - 0.5 AND ext.hi + 0.5),
cand AS (SELECT i.event_id, n.lon AS node_lon, n.lat AS node_lat, {_HAV.format(lo1='i.elon', la1='i.elat', lo2='n.lon', la2='n.lat')} AS trench_km
    FROM inside i, nodes n),
best AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY trench_km, node_lon, node_lat) = 1),
all_ev AS (SELECT ev.event_id, b.node_lon, b.node_lat, b.trench_km FROM ev LEFT JOIN best b ON ev.event_id = b.event_id)
SELECT a.event_id, a.node_lon, a.node_lat, a.trench_km,
    CASE WHEN (CASE WHEN s.strike > 180 THEN s.strike - 360 ELSE s.strike END) < 0
        THEN (CASE WHEN s.strike > 180 THEN s.strike - 360 ELSE s.strike END) + 360
        ELSE (CASE WHEN s.strike > 180 THEN s.strike - 360 ELSE s.strike END) END AS trench_strike
FROM all_ev a LEFT JOIN strikes s
    ON CAST(round_even(a.node_lon * 100, 0) AS BIGINT) = CAST(round_even(s.lon * 100, 0) AS BIGINT)
    AND CAST(round_even(a.node_lat * 100, 0) AS BIGINT) = CAST(round_even(s.lat * 100, 0) AS BIGINT)"""
