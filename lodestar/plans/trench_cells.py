"""Earthquakes and station motion side by side, per one-degree cell along the trench."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans.gps import profile_of
from lodestar.plans.slip import obliquity_table, partitioned_of
from lodestar.sources.sinks import checkpoint_root


def cell_summary(obliquity: DataFrame, profile: DataFrame) -> DataFrame:
    """One row per cell with an event or a station.

    An event or a station may have several rows, one for each repeated grid node; each
    is folded to one row first, so it weighs once."""
    cell = [F.floor("lon").cast("int").alias("cell_lon"), F.floor("lat").cast("int").alias("cell_lat")]
    place = ["event_id", "lon", "lat"]
    events = obliquity.select(*place, F.lit(0).alias("partitioned")).unionByName(partitioned_of(obliquity).select(*place, F.lit(1).alias("partitioned")))
    events = events.groupBy(*place).agg(F.max("partitioned").alias("partitioned")).select(*cell, F.lit(1).alias("event"), "partitioned")

    def velocity(kind: str):
        return F.avg(F.when(F.col("velocity_type") == kind, F.col("velocity"))).alias(kind)

    stations = profile.groupBy("sta", "lon", "lat").agg(velocity("v_trench_parallel"), velocity("v_trench_perpen"))
    stations = stations.select(*cell, F.lit(1).alias("station"), "v_trench_parallel", "v_trench_perpen")
    cells = events.unionByName(stations, allowMissingColumns=True).groupBy("cell_lon", "cell_lat").agg(
        F.count("event").alias("n_events"), F.coalesce(F.sum("partitioned"), F.lit(0)).alias("n_partitioned"), F.count("station").alias("n_stations"),
        F.avg("v_trench_parallel").alias("v_trench_parallel"), F.avg("v_trench_perpen").alias("v_trench_perpen"),
    )
    share = F.try_divide("n_partitioned", "n_events").alias("share_partitioned")
    return cells.select("cell_lon", "cell_lat", "n_events", "n_partitioned", share, "n_stations", "v_trench_parallel", "v_trench_perpen")


def trench_cell_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partitioned earthquakes beside mean station motion along and across the trench."""
    checkpoint_root(spark)
    return cell_summary(obliquity_table(spark, base_dir).checkpoint(), profile_of(spark, base_dir))
