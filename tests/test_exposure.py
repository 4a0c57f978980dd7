"""Earthquakes near stations against SQL that tries all pairs."""

import numpy as np
import pytest

from lodestar.operators import reach
from lodestar.plans import exposure
from table_checks import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_all_pairs(spark, folder):
    found = exposure.station_quake_exposure(spark, data_dir(folder))
    assert_same_rows(found, data_dir(folder), exposure.STATION_QUAKE_EXPOSURE_SQL)
    assert found.filter("n_events > 0").count() > 0


def crowd(n_observers, n_events):
    """Made-up observers and events, all of them close together, and periods of all lengths."""
    rng = np.random.default_rng(3)
    x, places = rng.random((n_observers, 3)) * [1, 1, 0] + [1, 1, 0], rng.random((n_events, 3)) * [3, 3, 0]
    first = rng.integers(0, 900, n_observers)
    return x, first, first + rng.integers(0, 500, n_observers) ** 2 // 500, places, np.sort(rng.integers(0, 1000, n_events)), rng.integers(50, 90, n_events) / 10


def test_reach_equals_all_pairs(monkeypatch):
    monkeypatch.setattr(reach, "PAIRS", 500)
    x, first, last, places, days, sizes = crowd(300, 2000)
    x[:100] = x[0]
    apart = np.sqrt(((x[:, None] - places) ** 2).sum(2))
    met = (apart <= 1) & (days >= first[:, None]) & (days <= last[:, None])
    count, greatest, latest = reach.events_within(x, first, last, places, days, sizes, 1.0)
    assert (count == met.sum(1)).all() and (count == 0).any()
    assert (greatest == np.where(met, sizes, -np.inf).max(1)).all()
    assert (latest[count > 0] == np.where(met, days, -1).max(1)[count > 0]).all()
    np.testing.assert_allclose(reach.nearest_within(x, first, last, places, days, 1.0), np.where(met, apart, np.inf).min(1), rtol=1e-9)


def test_crowds_are_not_compared_pair_by_pair(monkeypatch):
    compared = []
    measure = reach.pairs_within
    monkeypatch.setattr(reach, "pairs_within", lambda a, b, r: compared.append(len(a) * len(b)) or measure(a, b, r))
    reach.events_within(*crowd(8000, 40_000), 1.0)
    assert 0 < sum(compared) < 8000 * 40_000 / 10


def test_crowded_cubes_are_dealt_to_several_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(exposure, "STATIONS", 7)
    monkeypatch.setattr(exposure, "EVENTS", 11)
    assert_same_rows(exposure.station_quake_exposure(spark, small_dir), small_dir, exposure.STATION_QUAKE_EXPOSURE_SQL)
