"""Indicator panel jobs against the same results stated in SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from lodestar.operators.window import directional_rank, period_change
from lodestar.plans import dashboard as D
from lodestar.plans import panel as P
from lodestar.sources.files import read_csv
from lodestar.sources.sinks import write_csv

JOBS = [
    "clean_indicator_panel", "clean_gdp_panel", "build_indicator_star", "indicator_series_goals",
    "indicator_key_violations", "indicator_dimension_reconcile", "indicator_null_profile",
    "indicator_describe", "indicator_cardinalities", "focus_yoy_report", "peer_yoy_report",
    "trend_summary", "peer_pivot", "indicator_ranks", "rank_trend", "overall_rank",
    "focus_performance", "peer_change_view", "indicator_vs_gdp",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, small_dir, name, tmp_path):
    fn = getattr(P, name)
    df = fn(spark, small_dir)
    assert_same_rows(df, small_dir, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["clean_indicator_panel", "indicator_key_violations", "rank_trend", "indicator_describe",
                                  "build_indicator_star", "indicator_dimension_reconcile", "peer_pivot"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, name.upper() + "_SQL"))


def panel_rows(spark, rows):
    """A made-up panel from (country, series, year, value)."""
    rows = [(c, c, s, s, y, v) for c, s, y, v in rows]
    return spark.createDataFrame(rows, "country_name string, country_code string, series_name string, series_code string, year int, value double")


def test_csv_round_trip_keeps_difficult_text(spark, tmp_path):
    texts = ['a "quoted", word', "two\nlines", " blanks ", "NA", "é\\", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    path = write_csv(df, str(tmp_path / "copy"), "")
    back = {int(r.id): r.text for r in read_csv(spark, path, ["id", "text"], null_tokens=("",)).collect()}
    assert back == dict(enumerate(texts))


def test_period_change_gaps(spark):
    df = spark.createDataFrame(
        [("A", 2011, 10.0), ("A", 2012, 12.0), ("A", 2013, None), ("A", 2014, 0.0), ("A", 2015, 5.0)],
        "k string, year int, value double",
    )
    rows = period_change(df, ["k"], "year", "value").orderBy("year").collect()
    assert [r.yoy_change for r in rows] == [None, 2.0, None, None, 5.0]
    assert [r.yoy_pct_change for r in rows] == [None, 0.2, None, None, None]


def test_trend_summary_skips_gaps(spark):
    df = spark.createDataFrame(
        [("SGP", "S", "n", 2011 + i, v) for i, v in enumerate([10.0, 12.0, None, 0.0, 5.0])],
        "country_code string, series_code string, series_name string, year int, value double",
    )
    r = P.trend_summary_of(df).collect()[0]
    assert r.year_span == 5 and r.n_obs == 4
    assert r.avg_yoy_pct_change == pytest.approx(-0.4)
    assert r.avg_change_per_year == pytest.approx(-1.25)


def test_directional_rank(spark):
    df = spark.createDataFrame(
        [("H", 1, 5.0), ("H", 2, 5.0), ("H", 3, 3.0), ("H", 4, None), ("L", 1, 5.0), ("L", 2, 5.0), ("L", 3, 3.0)],
        "s string, c int, value double",
    )
    r = directional_rank(df, ["s"], "value", "s", ["H"], "rk").orderBy("s", "c").collect()
    assert [(x.s, x.rk) for x in r] == [("H", 1), ("H", 1), ("H", 2), ("L", 2), ("L", 2), ("L", 1)]


def test_dashboard_extract_counts_and_rerun(spark, small_dir, tmp_path):
    out = str(tmp_path / "extract")
    first = {r.table_name: r.n_rows for r in D.dashboard_extract(spark, small_dir, out).collect()}
    second = {r.table_name: r.n_rows for r in D.dashboard_extract(spark, small_dir, out).collect()}
    assert first == second
    assert first["panel"] == P.indicator_panel(spark, small_dir).count()
    assert first["ranks"] == P.indicator_ranks(spark, small_dir).count()
    assert first["peer_yoy"] == P.peer_yoy_report(spark, small_dir).count()


def test_cross_filter_all_members_keeps_everything(spark, small_dir):
    tables = D.dashboard_tables(spark, small_dir)
    assert D.cross_filter(tables["ranks"], None, ["country_code"]).count() == tables["ranks"].count()
    sel = spark.createDataFrame([("SGP", "PM2.5")], "country_code string, series_name string")
    views = D.cross_filtered(tables, "ranks", sel)
    assert {r.country_code for r in views["peer_yoy"].select("country_code").distinct().collect()} == {"SGP"}
    # focus YoY relates on series name only, so the series stays whole.
    assert views["focus_yoy"].count() == tables["focus_yoy"].filter(F.col("series_name") == "PM2.5").count()


def test_unreadable_cells_are_not_missing(spark):
    """Made-up rows: one with ten missing cells, one whose only filled cell is no number."""
    cells = ["", " .. ", None] + [".."] * 7
    rows = [("A", "AAA", "s", "S.1", *cells), ("B", "BBB", "s", "S.1", *cells[:9], "n/a"), ("C", "CCC", "s", "S.1", *cells[:9], " 2.5")]
    wide = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in P.TEXT_COLUMNS + P.YEAR_COLUMNS))
    got = P.clean_wide_panel(wide, {}, True).kept.select("country_code", "year", "value").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(c, y, 2.5 if (c, y) == ("CCC", 2020) else None) for c in ("BBB", "CCC") for y in range(2011, 2021)], key=str)
