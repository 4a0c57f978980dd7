"""Readers and small table operators, on rows the tests build."""

from __future__ import annotations

import pytest

from lodestar.operators.tables import attach_group_stats, cumulative_share, single_value, sort_by_list
from lodestar.sources.files import read_csv, read_lines, read_xyz_grid
from pyspark.sql import functions as F


def test_read_csv_by_position_with_tokens(spark, tmp_path):
    # A made-up export: quoted name with a comma, '..' cells and a footer row.
    p = tmp_path / "wide.csv"
    p.write_text('Country Name,Code,2011,2012\n"Hong Kong SAR, China",HKG,1.5,..\nSingapore,SGP,..,2\nData from database: X,,,\n')
    df = read_csv(spark, str(p), ["country_name", "country_code", "y2011", "y2012"], null_tokens=("..",),
                  numeric=["y2011", "y2012"])
    rows = {r.country_code: r for r in df.collect()}
    assert rows["HKG"].country_name == "Hong Kong SAR, China" and rows["HKG"].y2011 == 1.5 and rows["HKG"].y2012 is None
    assert rows["SGP"].y2012 == 2.0 and rows[None].country_name.startswith("Data from")


def test_read_xyz_grid_drops_missing(spark, tmp_path):
    p = tmp_path / "grid.xyz"
    p.write_text("140.0,38.0,NaN\n140.05,38.0,-5.5\n140.1,38.0,\n")
    rows = read_xyz_grid(spark, str(p), "depth").collect()
    assert [(r.lon, r.lat, r.depth) for r in rows] == [(140.05, 38.0, -5.5)]


def test_small_operators(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 3.0), ("b", 1, 2.0), ("b", 2, None)], "g string, k int, v double")
    g = {r.k: r.total for r in attach_group_stats(df.filter("g = 'a'"), ["g"], {"total": F.sum("v")}).collect()}
    assert g == {1: 4.0, 2: 4.0}
    cs = cumulative_share(df.filter("g = 'a'"), ["g"], "k", "v").orderBy("k").collect()
    assert [r.cum_share for r in cs] == pytest.approx([0.25, 1.0])
    sv = {r.g: r.v for r in single_value(df, ["g"], "v").collect()}
    assert sv == {"a": "*", "b": "2.0"}
    s = [r.g for r in sort_by_list(df, "g", ["b", "a"]).collect()]
    assert s[:2] == ["b", "b"]


def test_lines_keep_their_numbers_in_any_split(spark, tmp_path):
    """Files are read in splits of 64 bytes; lines are longer, shorter and empty."""
    texts = {f"f{k}.txt": [f"{k}:{i} " + "x" * (i * 37 % 150) if i % 5 else "" for i in range(n)] for k, n in enumerate((400, 1, 37))}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n" * (name != "f2.txt"), newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 64)
    try:
        got = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got)) == [(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)]
