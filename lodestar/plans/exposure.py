"""Which GPS velocities earthquakes may have disturbed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.geo import EARTH_RADIUS_KM, unit_vector
from lodestar.operators.reach import events_within, nearest_within
from lodestar.plans.catalog import CATALOG_LARGE_EVENTS_SQL, catalog_large_events
from lodestar.plans.gps import GPS_VELOCITY_INGEST_SQL, stations_of
from lodestar.sources.sinks import checkpoint_root

REACH_KM = 100.0
#: The reach as a straight line through a sphere of radius 1.
REACH = 2 * np.sin(REACH_KM / EARTH_RADIUS_KM / 2)
#: Side of the cubes of space that are searched apart; at least twice the reach.
SIDE = 4 * REACH
#: Stations and events that one task compares at a time, about.
STATIONS, EVENTS = 100_000, 500_000
PLACE = ["x", "y", "z"]


def _cubes(reach: float) -> Column:
    """Numbers of the cubes of space that lie within ``reach`` of a point."""
    low, high = ([F.floor((F.col(c) + r) / SIDE) for c in PLACE] for r in (-reach, reach))
    corners = [[(high if k >> i & 1 else low)[i] for i in range(3)] for k in range(8)]
    return F.explode(F.array_distinct(F.array(*[(x * 1000 + y) * 1000 + z for x, y, z in corners])))


def _dealt(rows: DataFrame, key: Column, own: str, other: str) -> DataFrame:
    """Each row in one of its cube's ``own`` parts, and there beside every one of the ``other`` parts."""
    return rows.withColumn(own, F.pmod(key, F.col(own)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))


def _exposed(stations: pa.Table, events: pa.Table) -> pa.Table:
    """The stations that an event affected, with the aggregates over those events."""
    events = events.sort_by("day")
    x, places = (np.column_stack([t[c].to_numpy() for c in PLACE]) for t in (stations, events))
    first, last, days = stations["first"].to_numpy(), stations["last"].to_numpy(), events["day"].to_numpy()
    count, magnitude, latest = events_within(x, first, last, places, days, events["magnitude"].to_numpy(), REACH)
    met = np.flatnonzero(count)
    chord = nearest_within(x[met], first[met], last[met], places, days, REACH)
    found = {"n": count[met], "chord": chord, "magnitude": magnitude[met], "latest": latest[met].astype(np.int32)}
    return pa.table({c: stations[c].take(pa.array(met)) for c in ("sta", "label")} | found)


def quake_exposure(stations: DataFrame, events: DataFrame) -> DataFrame:
    """Per station row: the events within reach during its observation period, both ends included.

    Events go to the cubes of space within their reach that hold stations. The rows of a crowded cube are
    dealt to several tasks, whose results add up. Missing dates or coordinates never match."""
    place = [v.alias(c) for c, v in zip(PLACE, unit_vector("lon", "lat"))]
    quakes = events.dropna(subset=["event_date", "lon", "lat"]).select(
        "event_id", F.unix_date("event_date").alias("day"), F.coalesce(F.greatest("mb", "ms"), F.lit(float("-inf"))).alias("magnitude"), *place)
    quakes = quakes.withColumn("cube", _cubes(REACH * (1 + 1e-9)))
    placed = stations.dropna(subset=["lon", "lat"]).filter(F.col("date_1") <= F.col("date_m")).select(
        "sta", "label", F.unix_date("date_1").alias("first"), F.unix_date("date_m").alias("last"), *place).withColumn("cube", _cubes(0.0))
    # The Earth's surface meets a few thousand cubes at most, so their counts are small tables.
    parts = placed.groupBy("cube").agg(F.ceil(F.count("*") / STATIONS).cast("int").alias("station_part"))
    crowds = quakes.join(F.broadcast(parts), "cube").groupBy("cube", "station_part").agg(F.ceil(F.count("*") / EVENTS).cast("int").alias("event_part"))
    quakes = _dealt(quakes.join(F.broadcast(crowds), "cube"), F.xxhash64("event_id"), "event_part", "station_part")
    placed = _dealt(placed.join(F.broadcast(crowds), "cube"), F.xxhash64("sta", "label"), "station_part", "event_part")
    group = ["cube", "station_part", "event_part"]
    near = placed.groupBy(*group).cogroup(quakes.groupBy(*group)).applyInArrow(
        _exposed, "sta string, label string, n long, chord double, magnitude double, latest int")
    found = near.groupBy("sta", "label").agg(
        F.sum("n").alias("n_events"), (2 * EARTH_RADIUS_KM * F.asin(F.min("chord") / 2)).alias("nearest_km"),
        F.nullif(F.max("magnitude"), F.lit(float("-inf"))).alias("max_magnitude"), F.date_from_unix_date(F.max("latest")).alias("last_event_date"))
    return stations.select("sta", "label").join(found, ["sta", "label"], "left").fillna(0, ["n_events"])


def station_quake_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large events within 100 km of each station while it was observed."""
    checkpoint_root(spark)  # both tables are read several times
    return quake_exposure(stations_of(spark, base_dir).checkpoint(), catalog_large_events(spark, base_dir).checkpoint())


STATION_QUAKE_EXPOSURE_SQL = f"""WITH stations AS ({GPS_VELOCITY_INGEST_SQL}), events AS ({CATALOG_LARGE_EVENTS_SQL}),
near AS (SELECT sta, label, event_date, greatest(mb, ms) AS magnitude, {2 * EARTH_RADIUS_KM} * asin(least(1, sqrt(
        sin(radians(e.lat - s.lat) / 2) ** 2 + cos(radians(s.lat)) * cos(radians(e.lat)) * sin(radians(e.lon - s.lon) / 2) ** 2))) AS km
    FROM stations s JOIN events e ON e.event_date BETWEEN s.date_1 AND s.date_m AND abs(e.lat - s.lat) < 1)
SELECT sta, label, count(km) AS n_events, min(km) AS nearest_km, max(magnitude) AS max_magnitude, max(event_date) AS last_event_date
FROM stations LEFT JOIN (SELECT * FROM near WHERE km <= {REACH_KM}) USING (sta, label) GROUP BY sta, label"""
