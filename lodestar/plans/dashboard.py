"""The benchmarking dashboard's data: the five tables it reads, written as one
extract, and cross-filtering of its views along the tables' relationships.

The dashboard relates its tables to the indicator panel (the hub):

* ranks and peer YoY on (country_code, series_name),
* focus YoY on series_name,
* the GDP panel on (country_code, year).

A selection made in one view is a set of key tuples; every other view keeps the rows
whose keys, along the relationship to the hub, occur in the selection. Filters are
``left_semi`` joins, so a view's rows are never multiplied by the relationship.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.reshape import null_safe_join_cond
from lodestar.plans import panel as P
from lodestar.sources.sinks import checkpoint_root, work_path, write_tables

# Relationship keys between the hub (the indicator panel) and each view.
RELATIONSHIPS = {
    "panel": ["country_code", "series_name", "year"],
    "ranks": ["country_code", "series_name"],
    "peer_yoy": ["country_code", "series_name"],
    "focus_yoy": ["series_name"],
    "gdp": ["country_code", "year"],
}


def dashboard_tables(spark: SparkSession, base_dir: str, materialize: bool = False) -> dict[str, DataFrame]:
    """The five tables of the dashboard, lazily. With ``materialize`` the two clean
    panels are checkpointed first, so views derived from them share one computation
    and one short lineage."""
    panel = P.indicator_panel(spark, base_dir)
    gdp = P.gdp_panel(spark, base_dir)
    if materialize:
        checkpoint_root(spark)
        panel, gdp = panel.checkpoint(eager=True), gdp.checkpoint(eager=True)
    return {
        "panel": panel,
        "gdp": gdp,
        "ranks": P.ranks_of(panel),
        "focus_yoy": P.focus_yoy(panel),
        "peer_yoy": P.peer_yoy(panel),
    }


def dashboard_extract(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: write the five dashboard tables (all replaced in one step on rerun) and
    return one row per table with the number of rows written, counted from the
    written files."""
    out = out_dir or work_path(spark, base_dir, "dashboard")
    counts = None
    for name, df in write_tables(dashboard_tables(spark, base_dir, materialize=True), out).items():
        c = df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        c = c.select(F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def cross_filter(target: DataFrame, selection: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose ``keys`` occur in ``selection`` (NULL matches NULL).
    ``selection=None`` means nothing is selected, so every row stays."""
    if selection is None:
        return target
    sel = selection.select(*keys).distinct()
    return target.join(sel, null_safe_join_cond(target, sel, keys), "left_semi")


def hub_selection(hub: DataFrame, selection: DataFrame, keys: list[str]) -> DataFrame:
    """Hub rows reached by a selection made on ``keys``."""
    return cross_filter(hub, selection, keys)


def cross_filtered(tables: dict[str, DataFrame], source: str, selection: DataFrame) -> dict[str, DataFrame]:
    """Restrict every view to the tuples selected in view ``source``.

    The selection is first carried to the hub over the source's relationship keys,
    then from the hub to each other view over that view's keys."""
    hub = hub_selection(tables["panel"], selection, RELATIONSHIPS[source])
    out = {}
    for name, df in tables.items():
        if name == source:
            out[name] = cross_filter(df, selection, RELATIONSHIPS[source])
        else:
            out[name] = cross_filter(df, hub, RELATIONSHIPS[name])
    return out


def cross_filtered_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dashboard view restricted to the (country, series) tuples selected in the
    rank view, here the tuples where a country ranks first in some year.

    Returns the restricted views stacked in long form: view name, country_code,
    series_name, year and the view's measure (value, rank or change)."""
    tables = dashboard_tables(spark, base_dir, materialize=True)
    selection = tables["ranks"].filter(F.col("country_rank") == 1).select("country_code", "series_name")
    views = cross_filtered(tables, "ranks", selection)
    measures = {
        "panel": ("value", F.col("country_code"), F.col("series_name")),
        "gdp": ("value", F.col("country_code"), F.col("series_name")),
        "ranks": ("country_rank", F.col("country_code"), F.col("series_name")),
        "peer_yoy": ("yoy_change", F.col("country_code"), F.col("series_name")),
        "focus_yoy": ("yoy_change", F.lit(P.FOCUS_COUNTRY), F.col("series_name")),
    }
    out = None
    for name, (measure, country, series) in measures.items():
        v = views[name].select(
            F.lit(name).alias("view"),
            country.alias("country_code"),
            series.alias("series_name"),
            F.col("year").cast("int").alias("year"),
            F.lit(measure).alias("measure"),
            F.col(measure).cast("double").alias("measure_value"),
        )
        out = v if out is None else out.unionByName(v)
    return out
