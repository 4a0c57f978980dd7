"""Catalog parsing, slip geometry, nearest-point joins and GPS jobs."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir
from lodestar.functions.geo import (
    bearing_360, convergence_components, geodesic_km, great_circle_km, signed_azimuth, slip_vector, trench_components,
)
from lodestar.functions.numeric import decimal_year_to_date
from lodestar.operators.nearest import nearest_on_ellipsoid, nearest_on_sphere
from lodestar.plans import catalog as C
from lodestar.plans import gps as G
from lodestar.plans import slip as S
from lodestar.plans import slip_files
from lodestar.plans.trench_cells import cell_summary
from lodestar.sources.tables import read_table
from lodestar.streaming import catalog_stream
from lodestar.streaming.catalog_stream import ingest_catalog_stream, process_batch

CATALOG_JOBS = ["parse_focal_catalog", "catalog_incomplete_records", "catalog_latest_events", "thrust_events",
                "catalog_large_events", "catalog_solution_history"]


@pytest.mark.parametrize("name", CATALOG_JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_jobs_match_sql(spark, name, folder, tmp_path):
    base = data_dir(folder)
    if name == "catalog_latest_events":
        df = C.catalog_latest_events(spark, base, table_path=str(tmp_path / "events"))
    else:
        df = getattr(C, name)(spark, base)
    assert_same_rows(df, base, getattr(C, name.upper() + "_SQL"))


def test_latest_events_upsert_is_idempotent(spark, small_dir, tmp_path):
    path = str(tmp_path / "events")
    first = C.catalog_latest_events(spark, small_dir, table_path=path).count()
    again = C.catalog_latest_events(spark, small_dir, table_path=path).count()
    assert first == again == C.latest_events(spark, small_dir).count()


def test_fixed_width_record(spark):
    # An invented record laid out at the catalog's character positions.
    lines = [
        "SYNT 2001/02/03 04:05:06.7  42.10  145.30  33.0 5.4 5.1 SYNTHETIC REGION",
        "S200102030405A   filler",
        "filler",
        "filler",
        "V10" + " " * 54 + "210 20   90  30 70   90",
    ]
    df = spark.createDataFrame([("f.ndk", i + 1, line) for i, line in enumerate(lines)], "source_file string, line_no long, line string")
    ev, inc = C.split_records(df)
    r = ev.collect()[0]
    assert inc.count() == 0
    assert r.event_id == "S200102030405A" and r.event_date == datetime.date(2001, 2, 3)
    assert (r.lat, r.lon, r.depth, r.mb, r.ms) == (42.10, 145.30, 33.0, 5.4, 5.1)
    assert r.location == "SYNTHETIC REGION"
    assert (r.strike_1, r.dip_1, r.rake_1, r.strike_2, r.dip_2, r.rake_2) == (210, 20, 90, 30, 70, 90)
    t = C.thrust_of(C.latest_per_event(ev)).collect()
    assert [(x.strike, x.dip, x.rake) for x in t] == [(210.0, 20.0, 90.0)]
    tie = spark.createDataFrame([("e", 140.0, 40.0, 10.0, 45.0, 45.0, 80.0, 100.0, 1.0, 2.0)],
                                "event_id string, lon double, lat double, depth double, dip_1 double, dip_2 double, rake_1 double, rake_2 double, strike_1 double, strike_2 double")
    tie = tie.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [("event_date", "date"), ("mb", "double"), ("ms", "double"), ("location", "string")]])
    assert C.thrust_of(tie).collect()[0].strike == 2.0


def test_thrust_rake_bounds_are_strict(spark):
    df = spark.createDataFrame([("a", 140.0, 40.0, 10.0, 20.0, 70.0, 70.0, 90.0, 1.0, 2.0)],
                               "event_id string, lon double, lat double, depth double, dip_1 double, dip_2 double, rake_1 double, rake_2 double, strike_1 double, strike_2 double")
    df = df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [("event_date", "date"), ("mb", "double"), ("ms", "double"), ("location", "string")]])
    assert C.thrust_of(df).count() == 0


def test_scalar_geometry_examples(spark):
    df = spark.createDataFrame([(210.0, 20.0, 90.0, -3.0, 4.0)], "s double, d double, r double, e double, n double")
    v = df.select(slip_vector("s", "d", "r").alias("v")).select("v.*", signed_azimuth("v.east", "v.north").alias("az")).first()
    assert (v.east, v.north, v.up, v.az) == pytest.approx((0.813798, -0.469846, 0.342020, 120.0), abs=1e-6)
    assert v.east ** 2 + v.north ** 2 + v.up ** 2 == pytest.approx(1.0)
    b = df.select(bearing_360("e", "n").alias("az")).first().az
    assert b == pytest.approx(323.130102, abs=1e-6)
    tp, tq = trench_components("e", "n", F.lit(240.0))
    cp, cq = convergence_components("e", "n", F.lit(300.0))
    r = df.select(tp.alias("a"), tq.alias("b"), cp.alias("c"), cq.alias("d")).first()
    assert (r.a, r.b, r.c, r.d) == pytest.approx((-0.598076, 4.964102, 4.598076, 1.964102), abs=1e-6)


def test_decimal_year_dates(spark):
    df = spark.createDataFrame([(2020.0,), (2020.5,), (2019.5,), (2020.9999,)], "t double")
    got = [r.d for r in df.select(decimal_year_to_date("t").alias("d")).collect()]
    assert got == [datetime.date(2020, 1, 1), datetime.date(2020, 7, 2), datetime.date(2019, 7, 2), datetime.date(2021, 1, 1)]


def test_sphere_and_ellipsoid_pick_different_points(spark):
    left = spark.createDataFrame([("q", 0.0, 0.0)], "id string, lon double, lat double")
    right = spark.createDataFrame([(1, 1.0, 0.0), (2, 0.0, 1.003)], "no int, rlon double, rlat double")
    s = nearest_on_sphere(left, right, "lon", "lat", "rlon", "rlat", ["no"], ["no"]).first()
    e = nearest_on_ellipsoid(left, right, "lon", "lat", "rlon", "rlat", ["no"], ["no"]).first()
    assert s.no == 1 and s.dist_km == pytest.approx(111.1951, abs=1e-3)
    assert e.no == 2 and e.geo_km == pytest.approx(110.9061, abs=1e-3)


def test_nearest_on_sphere_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = [(i, float(rng.uniform(-180, 180)), float(rng.uniform(-89, 89))) for i in range(300)]
    pts.append((300, None, 10.0))  # a point without coordinates
    # A dense cluster plus far-away nodes, with one exact duplicate node (a tie).
    nodes = [(float(140 + rng.uniform(0, 5)), float(40 + rng.uniform(0, 5))) for _ in range(200)]
    nodes += [(10.0, -60.0), (10.0, -60.0), (-100.0, 30.0)]
    left = spark.createDataFrame(pts, "id int, lon double, lat double")
    right = spark.createDataFrame(nodes, "nlon double, nlat double")
    got = {r.id: (r.nlon, r.nlat, r.dist_km) for r in nearest_on_sphere(left, right, "lon", "lat", "nlon", "nlat", ["nlon", "nlat"], ["nlon", "nlat"]).collect()}
    assert got[300] == (None, None, None)
    nl = np.array(nodes)
    for i, lon, lat in pts[:-1]:
        la1, la2 = math.radians(lat), np.radians(nl[:, 1])
        a = np.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * np.cos(la2) * np.sin((np.radians(nl[:, 0]) - math.radians(lon)) / 2) ** 2
        d = 2 * 6371.010 * np.arcsin(np.minimum(1, np.sqrt(a)))
        best = min(range(len(nodes)), key=lambda k: (round(d[k], 9), nodes[k]))
        assert got[i][2] == pytest.approx(d[best], rel=1e-9)
        assert (got[i][0], got[i][1]) == nodes[best]


def test_geodesic_known_distances(spark):
    known = [
        (144.424867888889, -37.9510334166667, 143.926495527778, -37.6528211388889, 54.972271),  # Flinders Peak to Buninyong
        (10.0, 0.0, 10.0, 90.0, 10001.965729),  # a quarter of a meridian
        (359.5, 0.0, -0.5, 0.0, 0.0),  # the same place, written in two ways
        (20.0, 0.0, 21.0, 0.0, 111.319490793),
        (140.0, 40.0, 140.0, 40.0, 0.0),
        (0.0, 0.0, 180.0, 0.0, None),
        (None, 0.0, 180.0, 0.0, None),
    ]
    df = spark.createDataFrame(known, "a double, b double, c double, d double, km double")
    plan = df.select(geodesic_km("a", "b", "c", "d").alias("got"), "km")
    for row in plan.collect():
        assert row.got == (None if row.km is None else pytest.approx(row.km, abs=1e-6)), row


@pytest.mark.parametrize("name", ["slab_trench_nodes", "plate_motion_points", "slip_trench_strike"])
def test_slip_jobs_match_sql(spark, name):
    base = data_dir("sf0.001")
    assert_same_rows(getattr(S, name)(spark, base), base, getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["gps_velocity_ingest", "station_speed_azimuth", "station_vector_endpoints", "station_nearest_trench"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gps_jobs_match_sql(spark, name, folder, tmp_path):
    base = data_dir(folder)
    fn = getattr(G, name)
    df = fn(spark, base, str(tmp_path / "gps")) if name == "gps_velocity_ingest" else fn(spark, base)
    assert_same_rows(df, base, getattr(G, name.upper() + "_SQL"))


def test_partitioning_filter_examples(spark):
    rows = [("e", 75.0, 80.0), ("f", 90.0, 80.0), ("g", 90.0, 90.0), ("h", 90.0, 100.0), ("i", 105.0, 100.0)]
    df = spark.createDataFrame(rows, "event_id string, phi double, psi double")
    assert sorted(r.event_id for r in S.partitioned_of(df).collect()) == ["e", "i"]
    tags = {r.event_id: r.region for r in S.region_tags_of(df).collect()}
    assert tags == {"e": "other", "f": "partitioned_low", "g": "other", "h": "partitioned_high", "i": "other"}


def test_slip_obliquity_angles(spark):
    base = data_dir("sf0.001")
    rows = S.obliquity_table(spark, base).collect()
    assert rows
    for r in rows:
        if r.trench_strike is not None and r.slip_azimuth is not None:
            assert r.phi == pytest.approx(r.trench_strike - r.slip_azimuth)
        if r.plate_azimuth is not None:
            assert r.psi == pytest.approx(abs(r.trench_strike - r.plate_azimuth))


def test_velocity_profile_components(spark):
    base = data_dir("sf0.01")
    rows = G.gps_velocity_profile(spark, base).collect()
    assert rows and all(r.dist_km < 600 for r in rows)
    assert {r.velocity_type for r in rows} <= {"v_trench_parallel", "v_trench_perpen", "v_plate_covg_parallel", "v_plate_covg_perpen"}
    g = great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0))
    assert spark.range(1).select(g.alias("d")).first().d == pytest.approx(111.1951, abs=1e-3)


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def invented_record(event, day="2001/02/03", lat=42.1, planes="210 20   90  30 70   90"):
    """The five lines of a made-up record at the catalog's character positions."""
    return [f"SYNT {day} 04:05:06.7 {lat:6.2f}  145.30  33.0 5.4 5.1 SYNTHETIC REGION", f"{event:<16} filler", "filler", "filler",
            "V10" + " " * 54 + planes]


def test_stream_stops_restarts_and_revises(spark, tmp_path):
    """Lines arrive out of order in three waves; the last wave repeats a line and revises an event."""
    first, second, revised = invented_record("E1"), invented_record("E2", "2001/03/01"), invented_record("E1", "2001/03/09")
    rows = [("a.ndk", i + 1, line) for i, line in enumerate(first + second)]
    waves = [rows[::2], rows[1::2], [rows[0], ("b.ndk", 11, "half a record"), *[("b.ndk", i + 1, line) for i, line in enumerate(revised)]]]
    landing, state, seen = str(tmp_path / "landing"), str(tmp_path / "state"), []
    for wave in waves:
        lines_frame(spark, wave).coalesce(1).write.mode("append").parquet(landing)
        tables = ingest_catalog_stream(spark, landing, state)
        months = {str(r.month): r.n_events for r in C.monthly_seismicity(tables["events"]).collect()}
        seen.append((months, sorted(tuple(r)[:3] for r in tables["incomplete"].collect())))
    assert seen == [
        ({}, [("a.ndk", 0, 3), ("a.ndk", 1, 2)]),
        ({"2001-02-01": 1, "2001-03-01": 1}, []),
        ({"2001-03-01": 2}, [("b.ndk", 2, 1)]),
    ]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    state = str(tmp_path / "state")
    rows = [("a.ndk", i + 1, line) for i, line in enumerate(invented_record("E1"))]
    for batch in (rows[:2], rows[2:], rows[2:]):
        process_batch(lines_frame(spark, batch), state)
    lines_frame(spark, rows[:1]).write.parquet(str(tmp_path / "landing"))
    tables = ingest_catalog_stream(spark, str(tmp_path / "landing"), state)
    assert [r.event_id for r in tables["events"].collect()] == ["E1"] and tables["incomplete"].count() == 0


def test_solution_history_of_a_moved_event(spark):
    """A made-up event is repeated, moved one degree north, and moved back."""
    rows = []
    for name, lat in (("a", 42.1), ("b", 42.1), ("c", 43.1), ("d", 42.1)):
        rows += [(name, i + 1, line) for i, line in enumerate(invented_record("E1", lat=lat))]
    found = C.solution_history(C.split_records(lines_frame(spark, rows))[0]).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.is_current) for r in found] == [(1, "a", "c", False), (2, "c", "d", False), (3, "d", None, True)]
    assert found[0].shift_km is None and [r.shift_km for r in found[1:]] == pytest.approx([111.195, 111.195], abs=0.01)


def test_streamed_table_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same_rows(catalog_stream.catalog_stream_ingest(spark, odd_dir), odd_dir, C.CATALOG_LATEST_EVENTS_SQL)
    assert_same_rows(catalog_stream.seismicity_stream_monthly(spark, odd_dir), odd_dir, C.SEISMICITY_STREAM_MONTHLY_SQL)


def test_cell_summary_counts_each_event_and_station_once(spark):
    """Made-up rows: one event on two grid nodes, one station with two rows of a velocity type."""
    obliquity = spark.createDataFrame(
        [("e1", 143.5, 40.2, 90.0, 60.0), ("e1", 143.5, 40.2, 10.0, 60.0), ("e2", 143.9, 40.9, 10.0, 60.0), ("e3", -0.5, 40.0, 10.0, 60.0)],
        "event_id string, lon double, lat double, phi double, psi double")
    profile = spark.createDataFrame(
        [("s1", 143.1, 40.1, "v_trench_parallel", 1.0), ("s1", 143.1, 40.1, "v_trench_parallel", 3.0), ("s2", 143.2, 40.1, "v_trench_parallel", 5.0),
         ("s2", 143.2, 40.1, "v_trench_perpen", None), ("s3", 144.2, 40.1, "v_trench_perpen", 7.0)],
        "sta string, lon double, lat double, velocity_type string, velocity double")
    rows = sorted((tuple(r) for r in cell_summary(obliquity, profile).collect()), key=lambda r: r[:2])
    assert rows == [(-1, 40, 1, 0, 0.0, 0, None, None), (143, 40, 2, 1, 0.5, 2, 3.5, None), (144, 40, 0, 0, None, 1, None, 7.0)]


def test_numbers_out_of_range_are_null(spark):
    """Made-up station lines with numbers that no integer or calendar holds."""
    def line(sta, t_1, t_m, n):
        return " ".join([sta, "L", t_1, t_m, "1", "1", "1", n, *["0.01"] * 15, "3", "40", "-170", "5"])

    lines = [line("A", "2019.5", "1e12", "3000000000000"), line("B", "-4", "NaN", "7"), line("C", "2020.9999", "1e400", "x")]
    stations, _ = G.ingest_split(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    got = {r.sta: (str(r.date_1), r.date_m, r.n, r.lon) for r in stations.collect()}
    assert got == {"A": ("2019-07-02", None, None, 190.0), "B": ("None", None, 7, 190.0), "C": ("2021-01-01", None, None, 190.0)}


def test_file_account_reads_the_catalog_once(spark, tmp_path, monkeypatch):
    """Invented records: an event revised in a later file, one repeated, one that slips obliquely, one outside the box and incomplete ones."""
    def numbered(file, *records):
        return [(file, number, line) for number, line in enumerate((line for r in records for line in r), 1)]

    first, oblique = invented_record("A1"), invented_record("B1", planes="130 20   90 310 70   90")
    nameless, cut = [first[0], " " * 16, *first[2:]], [*first[:2], None, *first[3:]]
    lines = numbered("a", first, oblique, invented_record("C1", lat=10.0)) + numbered("b", first, first, nameless, cut)
    lines += numbered("c", cut) + numbered("a", first)[:3] + [(None, n, line) for _, n, line in numbered("", invented_record("D1"))]
    tables = {
        "catalog_lines": (lines, "source_file string, line_no long, line string"),
        "slab_depth": ([(145.3, 42.0, -5.0), (145.3, 43.0, None)], "lon double, lat double, depth double"),
        "slab_strike": ([(145.3, 42.0, 130.0)], "lon double, lat double, strike double"),
        "plate_motion": ([(1, 42.0, 145.0, 80.0, 70.0, 0.0, 0.0, "P")],
                         "no int, lat double, long double, vel double, azimuth double, n_vel double, e_vel double, reference_plate string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    read = []
    for module in (C, S, slip_files):
        monkeypatch.setattr(module, "read_table", lambda spark, base, name: read.append(name) or read_table(spark, base, name))
    account = slip_files.catalog_file_account(spark, str(tmp_path))
    assert sorted(map(tuple, account.collect()), key=str) == [("a", 3, 0, 2, 1, 1), ("b", 3, 1, 1, 1, 0), ("c", 0, 1, 0, 0, 0), (None, 1, 0, 0, 0, 0)]
    assert read.count("catalog_lines") == 1 and not any("catalog_lines" in f for f in account.inputFiles())
