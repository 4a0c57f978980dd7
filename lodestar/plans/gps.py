"""GPS station velocities: ingest of the blank-separated velocity file and the
velocity components against the trench and the plate-convergence direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.geo import bearing_360, convergence_components, trench_components
from lodestar.functions.numeric import decimal_year_to_date, parse_double, parse_int, wrap_360
from lodestar.operators.nearest import nearest_on_ellipsoid, nearest_on_sphere
from lodestar.operators.reshape import melt, unique_by_key
from lodestar.plans.slip import attach_strike, plates_for_join, slab_strike_clean, trench_nodes
from lodestar.sources.sinks import checkpoint_root, work_path, write_tables
from lodestar.sources.tables import read_table

# Field names of a velocity line, in order.
GPS_FIELDS = [
    "sta", "label", "t_1", "t_m", "delt", "m", "mgood", "n", "ve50", "vn50", "vu50", "sve", "svn", "svu",
    "xe50", "xn50", "xu50", "fe", "fn", "fu", "sde", "sdn", "sdu", "nstep", "lat", "long", "h",
]
TEXT_FIELDS = {"sta", "label"}
INT_FIELDS = {"m", "mgood", "n", "nstep"}
M_TO_CM = 100.0
# Profile window and the box of strike nodes that defines distance from the trench.
PROFILE_LON = (140.0, 147.0)
PROFILE_LAT = (41.5, 46.0)
STRIKE_BOX_LON = (143.0, 147.0)
STRIKE_BOX_LAT = (41.5, 43.5)
PROFILE_MAX_KM = 600.0
ENDPOINT_SCALE = 0.2


def split_lines(lines: DataFrame) -> DataFrame:
    """(line_no, fields) with the trimmed line split on runs of blanks."""
    return lines.select("line_no", F.split(F.trim(F.col("line")), r"\s+").alias("fields"))


def typed_fields(fields) -> list:
    out = []
    for i, name in enumerate(GPS_FIELDS):
        v = F.get(fields, i)
        if name in TEXT_FIELDS:
            out.append(v.alias(name))
        elif name in INT_FIELDS:
            out.append(parse_int(v).alias(name))
        else:
            out.append(parse_double(v, ()).alias(name))
    return out


def ingest_split(lines: DataFrame):
    """(station rows, quarantined lines). Lines without 27 fields are quarantined;
    equal field lists count once; a (sta, label) on several different lines is
    quarantined."""
    sp = split_lines(lines)
    good = F.size("fields") == len(GPS_FIELDS)
    bad_shape = sp.filter(~good).select("line_no", "fields", F.lit("field count").alias("reason"))
    ok = sp.filter(good).select(F.get("fields", 0).alias("sta"), F.get("fields", 1).alias("label"), "fields")
    split = unique_by_key(ok, ["sta", "label"])
    conflicts = split.quarantined.select(F.lit(None).cast("long").alias("line_no"), "fields", F.lit("conflicting station").alias("reason"))
    t = split.kept.select(*typed_fields(F.col("fields")))
    ve, vn = F.col("ve50") * M_TO_CM, F.col("vn50") * M_TO_CM
    stations = t.select(
        "sta", "label", "t_1", "t_m",
        decimal_year_to_date("t_1").alias("date_1"),
        decimal_year_to_date("t_m").alias("date_m"),
        "n",
        ve.alias("ve"), vn.alias("vn"), (F.col("vu50") * M_TO_CM).alias("vu"),
        "sve", "svn", "lat",
        wrap_360("long").alias("lon"),
        "h",
        F.sqrt(ve * ve + vn * vn).alias("speed"),
    )
    return stations, bad_shape.unionByName(conflicts)


def stations_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_split(read_table(spark, base_dir, "gps_lines"))[0]


def gps_velocity_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: parse the velocity file, write the quarantined lines and the station
    velocity table, and return the written table."""
    out = out_dir or work_path(spark, base_dir, "gps")
    stations, quarantine = ingest_split(read_table(spark, base_dir, "gps_lines"))
    return write_tables({"quarantine": quarantine, "stations": stations}, out)["stations"]


def station_speed_azimuth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Horizontal speed (cm/yr) and bearing in [0, 360) of every station velocity."""
    s = stations_of(spark, base_dir).filter(F.col("ve").isNotNull() & F.col("vn").isNotNull())
    return s.select("sta", "label", "ve", "vn", F.sqrt(F.col("ve") ** 2 + F.col("vn") ** 2).alias("speed"),
                    bearing_360("ve", "vn").alias("azimuth_deg"))


def nearest_trench_of(stations: DataFrame, nodes: DataFrame, strike_rows: DataFrame) -> DataFrame:
    pts = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    n = nodes.select(F.col("lon").alias("node_lon"), F.col("lat").alias("node_lat"))
    near = nearest_on_sphere(pts, n, "lon", "lat", "node_lon", "node_lat", ["node_lon", "node_lat"], ["node_lon", "node_lat"], dist_col="trench_km",
                             left_key=["sta", "label"])
    return attach_strike(near, "node_lon", "node_lat", strike_rows, "node_strike")


def station_nearest_trench(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station with its nearest shallow trench node, the distance and the strike there."""
    st = stations_of(spark, base_dir).select("sta", "label", "lon", "lat")
    out = nearest_trench_of(st, trench_nodes(spark, base_dir), slab_strike_clean(spark, base_dir))
    return out.select("sta", "label", "node_lon", "node_lat", "trench_km", "node_strike")


def profile_of(spark: SparkSession, base_dir: str) -> DataFrame:
    stations = stations_of(spark, base_dir)
    latest = stations.groupBy("sta").agg(F.max("label").alias("label"))
    s = stations.join(latest, ["sta", "label"]).filter(
        F.col("lon").between(*PROFILE_LON) & F.col("lat").between(*PROFILE_LAT)
        & (F.col("ve") <= 0) & F.col("ve").isNotNull() & F.col("vn").isNotNull()
    ).select("sta", "label", "lon", "lat", "ve", "vn")
    # The selected stations feed three nearest-point joins: compute them once.
    checkpoint_root(spark)
    s = s.checkpoint(eager=True)
    strikes = slab_strike_clean(spark, base_dir)
    trench = nearest_trench_of(s, trench_nodes(spark, base_dir), strikes)
    box = strikes.filter(F.col("lon").between(*STRIKE_BOX_LON) & F.col("lat").between(*STRIKE_BOX_LAT)).select(
        F.col("lon").alias("_blon"), F.col("lat").alias("_blat")
    )
    dist = nearest_on_sphere(s.select("sta", "label", "lon", "lat"), box, "lon", "lat", "_blon", "_blat", [], [], dist_col="dist_km",
                             left_key=["sta", "label"]).select(
        "sta", "label", "dist_km"
    )
    plates = plates_for_join(spark, base_dir)
    plate = nearest_on_ellipsoid(
        s.select("sta", "label", "lon", "lat"), plates, "lon", "lat", "_plon", "_plat", ["plate_no", "plate_azimuth"], ["plate_no"],
        dist_col="plate_km", left_key=["sta", "label"],
    ).select("sta", "label", "plate_azimuth")
    rows = trench.join(dist, ["sta", "label"], "left").join(plate, ["sta", "label"], "left")
    p = F.when(F.col("node_strike").isNotNull(), F.col("plate_azimuth"))
    tp, tq = trench_components("ve", "vn", "node_strike")
    cp, cq = convergence_components("ve", "vn", p)
    long = melt(
        rows,
        ["sta", "lon", "lat", "dist_km"],
        {"v_trench_parallel": tp, "v_trench_perpen": tq, "v_plate_covg_parallel": cp, "v_plate_covg_perpen": cq},
        "velocity_type",
        "velocity",
    )
    return long.filter(F.col("dist_km") < PROFILE_MAX_KM)


def gps_velocity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trench- and convergence-parallel and perpendicular station velocities (cm/yr)
    against distance from the trench, in long form."""
    return profile_of(spark, base_dir).select("sta", "lon", "lat", "dist_km", "velocity_type", "velocity")


def station_vector_endpoints(spark: SparkSession, base_dir: str, scale: float = ENDPOINT_SCALE) -> DataFrame:
    """Arrow end points of station velocity vectors in plain degrees."""
    s = stations_of(spark, base_dir).filter(
        F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("ve").isNotNull() & F.col("vn").isNotNull()
    )
    return s.select("sta", "label", "lon", "lat", (F.col("lon") + scale * F.col("ve")).alias("end_lon"),
                    (F.col("lat") + scale * F.col("vn")).alias("end_lat"))



# --------------------------------------------------------------------------- oracle SQL


def _num(t: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"


def _date(t: str) -> str:
    t = f"(CASE WHEN {t} >= 0 AND {t} < 10000 THEN {t} END)"
    y = f"CAST(floor({t}) AS INTEGER)"
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    days = f"CASE WHEN {leap} THEN 366 ELSE 365 END"
    return f"CAST(make_date({y}, 1, 1) + CAST(round_even(({t} - floor({t})) * {days}, 0) AS INTEGER) AS DATE)"


_FIELD_SQL = ", ".join(
    (f"f[{i + 1}] AS {n}" if n in TEXT_FIELDS else (f"TRY_CAST(trunc({_num(f'f[{i + 1}]')}) AS INTEGER) AS {n}" if n in INT_FIELDS else f"{_num(f'f[{i + 1}]')} AS {n}"))
    for i, n in enumerate(GPS_FIELDS)
)
STATIONS_CTES = f"""sp AS (SELECT string_split_regex(trim(line), '\\s+') AS f FROM gps_lines),
ok AS (SELECT DISTINCT f FROM sp WHERE len(f) = 27),
one AS (SELECT f[1] AS sta, f[2] AS label FROM ok GROUP BY 1, 2 HAVING count(*) = 1),
kept AS (SELECT ok.f FROM ok JOIN one ON ok.f[1] IS NOT DISTINCT FROM one.sta AND ok.f[2] IS NOT DISTINCT FROM one.label),
typed AS (SELECT {_FIELD_SQL} FROM kept),
stations AS (SELECT sta, label, t_1, t_m, {_date('t_1')} AS date_1, {_date('t_m')} AS date_m, n,
    ve50 * 100 AS ve, vn50 * 100 AS vn, vu50 * 100 AS vu, sve, svn, lat,
    CASE WHEN long < 0 THEN long + 360 ELSE long END AS lon, h, sqrt(ve50 * 100 * ve50 * 100 + vn50 * 100 * vn50 * 100) AS speed
    FROM typed)"""
GPS_VELOCITY_INGEST_SQL = f"WITH {STATIONS_CTES}\nSELECT * FROM stations"
STATION_SPEED_AZIMUTH_SQL = f"""WITH {STATIONS_CTES}
SELECT sta, label, ve, vn, sqrt(ve * ve + vn * vn) AS speed,
    CASE WHEN ve = 0 AND vn = 0 THEN NULL ELSE (degrees(atan2(ve, vn)) + 360) % 360 END AS azimuth_deg
FROM stations WHERE ve IS NOT NULL AND vn IS NOT NULL"""
STATION_VECTOR_ENDPOINTS_SQL = f"""WITH {STATIONS_CTES}
SELECT sta, label, lon, lat, lon + 0.2 * ve AS end_lon, lat + 0.2 * vn AS end_lat FROM stations
WHERE lon IS NOT NULL AND lat IS NOT NULL AND ve IS NOT NULL AND vn IS NOT NULL"""
_HAV = ("2 * 6371.010 * asin(least(1, sqrt(pow(sin(radians({la2} - {la1}) / 2), 2) + cos(radians({la1})) * cos(radians({la2}))"
        " * pow(sin(radians({lo2} - {lo1}) / 2), 2))))")
STATION_NEAREST_TRENCH_SQL = f"""WITH {STATIONS_CTES},
nodes AS (SELECT lon, lat FROM slab_depth WHERE depth IS NOT NULL AND NOT isnan(depth) AND depth >= -10),
strikes AS (SELECT lon, lat, strike FROM slab_strike WHERE strike IS NOT NULL AND NOT isnan(strike)),
cand AS (SELECT s.sta, s.label, n.lon AS node_lon, n.lat AS node_lat, {_HAV.format(lo1='s.lon', la1='s.lat', lo2='n.lon', la2='n.lat')} AS trench_km
    FROM stations s, nodes n WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL),
best AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY sta, label ORDER BY trench_km, node_lon, node_lat) = 1)
SELECT b.sta, b.label, b.node_lon, b.node_lat, b.trench_km, s.strike AS node_strike FROM best b LEFT JOIN strikes s
    ON CAST(round_even(b.node_lon * 100, 0) AS BIGINT) = CAST(round_even(s.lon * 100, 0) AS BIGINT)
    AND CAST(round_even(b.node_lat * 100, 0) AS BIGINT) = CAST(round_even(s.lat * 100, 0) AS BIGINT)"""
