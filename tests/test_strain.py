"""Strain cells against SQL, and against a planted deformation."""

import math

import pytest

from lodestar.functions.geo import EARTH_RADIUS_KM
from lodestar.plans import strain
from table_checks import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, folder):
    assert_same_rows(strain.gps_strain_cells(spark, data_dir(folder)), data_dir(folder), strain.GPS_STRAIN_CELLS_SQL)


def test_planted_rotation(spark):
    """Made-up stations that turn as one, an outdated solution, and three stations on a line."""
    turn, rows = 3e-5, []
    for i, (lon, lat) in enumerate([(140.1, 40.2), (140.8, 40.3), (140.4, 40.9), (140.6, 40.5)]):
        x = EARTH_RADIUS_KM * math.cos(math.radians(40.5)) * math.radians(lon - 140.5)
        y = EARTH_RADIUS_KM * math.radians(lat - 40.5)
        rows.append((f"a{i}", "2", lon, lat, 5 - turn * y, 2 + turn * x))
    rows.append(("a0", "1", 140.1, 40.2, 99.0, 99.0))
    rows += [(f"b{i}", "1", 150.1 + i / 10, 40.1 + i / 10, float(i), 0.0) for i in range(3)]
    got = {r.cell_lon: r for r in strain.strain_cells(spark.createDataFrame(rows, "sta string, label string, lon double, lat double, ve double, vn double")).collect()}
    assert got[140][2:] == pytest.approx((4, 0, 0, 0, turn * 1e4, 0), abs=1e-9)
    assert got[150][2:] == (3, None, None, None, None, None)
