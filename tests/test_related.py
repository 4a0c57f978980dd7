"""Aggregates over related tables against plain Python over all paths."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators.related import Measure, path_between, related_aggregate

LINKS = {("orders", "customers"): ["customer"], ("customers", "regions"): ["region"], ("regions", "prices"): ["region", "year"]}


def test_paths():
    assert path_between(LINKS, "prices", "orders") == [("regions", ["region", "year"]), ("customers", ["region"]), ("orders", ["customer"])]
    assert path_between(LINKS, "orders", "orders") == []
    with pytest.raises(ValueError):
        path_between(LINKS, "orders", "elsewhere")


def test_each_row_counts_once_over_three_steps(spark):
    """Made-up tables in which every key repeats and some are null."""
    rng = np.random.default_rng(2)
    pick = lambda n: None if rng.random() < 0.1 else int(rng.integers(n))
    orders = [(pick(3), pick(12), k) for k in range(60)]
    customers = [(pick(12), pick(5), k) for k in range(20)]
    regions = [(pick(5), pick(3), k) for k in range(14)]
    prices = [(pick(5), pick(3), float(k)) for k in range(30)]
    tables = {
        "orders": spark.createDataFrame(orders, "kind int, customer int, amount int"),
        "customers": spark.createDataFrame(customers, "customer int, region int, age int"),
        "regions": spark.createDataFrame(regions, "region int, year int, size int"),
        "prices": spark.createDataFrame(prices, "region int, year int, price double"),
    }
    got = related_aggregate(tables, LINKS, "orders", {"customer": F.col("kind")}, {
        "n": Measure("orders", F.col("amount"), F.count), "ages": Measure("customers", F.col("age"), F.sum), "total": Measure("prices", F.col("price"), F.sum),
    }, filters={"customers": F.col("age") < 15})
    expected = {}
    same = lambda *pairs: all(a is not None and a == b for a, b in pairs)
    for kind in {o[0] for o in orders}:
        mine = [o for o in orders if o[0] == kind]
        known = [c for c in customers if c[2] < 15 and any(same((o[1], c[0])) for o in mine)]
        reached = {p for c, r, p in itertools.product(known, regions, prices) if same((c[1], r[0]), (r[0], p[0]), (r[1], p[1]))}
        expected[kind] = (len(mine), sum(c[2] for c in known) if known else None, sum(p[2] for p in reached) if reached else None)
    assert {r.customer: (r.n, r.ages, r.total) for r in got.collect()} == expected


def test_a_table_on_the_way_does_not_multiply_keys(spark):
    """Made-up sales lead to their shop's visits, and from there by the same key to its costs."""
    tables = {
        "sales": spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", 3), ("c", None)], "kind string, shop int"),
        "visits": spark.createDataFrame([(1, k) for k in range(50)] + [(2, 0), (None, 0)], "shop int, day int"),
        "costs": spark.createDataFrame([(1, 5), (1, 6), (2, 7), (3, 8), (None, 9)], "shop int, cost int"),
    }
    got = related_aggregate(tables, {("sales", "visits"): ["shop"], ("visits", "costs"): ["shop"]}, "sales", {"kind": F.col("kind")}, {
        "n": Measure("sales", F.col("kind"), F.count), "cost": Measure("costs", F.col("cost"), F.sum)})
    assert {tuple(r) for r in got.collect()} == {("a", 2, 11), ("b", 2, 18), ("c", 2, None)}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 1 and plan.count("Join Inner") == 1
