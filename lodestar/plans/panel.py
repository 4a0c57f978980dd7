"""Indicator benchmarking: from a raw wide export to a clean annual panel, a star
schema, year-on-year change, trends, peer comparisons and country rankings.

The raw export has one row per (country, series) with ten year columns as text. The
jobs here clean it into a long panel (one row per country, series and year), then
derive every report lazily from that panel. Each job function takes the SparkSession
and the folder holding the raw tables and returns a DataFrame; the ``*_SQL``
constants state the same results in plain SQL over the raw tables, for testing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.numeric import highlight, is_missing_text, parse_double, recode, round_half_away
from lodestar.operators.quantiles import describe_long
from lodestar.operators.reshape import (
    Split,
    key_violations,
    melt,
    null_counts,
    null_safe_join_cond,
    reconcile_dimension,
    split_star,
    unique_by_key,
)
from lodestar.operators.window import directional_rank, period_change
from lodestar.sources.sinks import checkpoint_root, publish, work_path, write_csv, write_tables, write_version
from lodestar.sources.tables import read_table

YEARS = list(range(2011, 2021))
TEXT_COLUMNS = ["country_name", "country_code", "series_name", "series_code"]
YEAR_COLUMNS = [f"y{y}" for y in YEARS]
MISSING_TOKENS = ("..",)

# Short names of the six tracked indicator series, by series code.
INDICATOR_SERIES_NAMES = {
    "EG.EGY.PRIM.PP.KD": "Energy intensity",
    "EG.FEC.RNEW.ZS": "Renewable energy consumption",
    "EN.ATM.CO2E.PC": "CO2 emissions",
    "EN.ATM.PM25.MC.M3": "PM2.5",
    "GB.XPD.RSDV.GD.ZS": "R&D",
    "NY.ADJ.SVNX.GN.ZS": "Adjusted net savings",
}
# Names of the two GDP series, by series code.
GDP_SERIES_NAMES = {
    "GDP.PCAP.CUR": "GDP per capita",
    "GDP.PCAP.GRW": "GDP per capita growth",
}
# Country names shortened for display.
COUNTRY_RENAMES = {"Hong Kong SAR, China": "Hong Kong"}
# Sustainable-development goal of each tracked series; other series have none.
SDG_GOALS = {
    "EG.EGY.PRIM.PP.KD": "SDG 7",
    "EG.FEC.RNEW.ZS": "SDG 7",
    "EN.ATM.CO2E.PC": "SDG 9",
    "GB.XPD.RSDV.GD.ZS": "SDG 9",
    "EN.ATM.PM25.MC.M3": "SDG 11",
    "NY.ADJ.SVNX.GN.ZS": "SDG 12",
}
# Series where a higher value is better; for all others lower is better.
HIGHER_IS_BETTER = ["EG.FEC.RNEW.ZS", "GB.XPD.RSDV.GD.ZS", "NY.ADJ.SVNX.GN.ZS"]
# The focus country and its peers, in display order.
FOCUS_COUNTRY = "SGP"
FOCUS_LABEL = "Singapore"
PEER_COUNTRIES = ["SGP", "USA", "GBR", "FIN", "AUS", "JPN", "PRK", "HKG"]
# Long indicator labels for charts, by short series name.
INDICATOR_LABELS = {
    "Adjusted net savings": "Adjusted Net Savings (% of GNI)",
    "CO2 emissions": "CO2 emissions (metric tons per capita)",
    "Energy intensity": "Energy Intensity (MJ/$2017 PPP GDP)",
    "PM2.5": "PM2.5 Mean Annual Exposure (μg/m³)",
    "R&D": "R&D Expenditure (% of GDP)",
    "Renewable energy consumption": "Renewable Energy Consumption (% of total final energy consumption)",
}
# Year cap of the rank trend view.
RANK_TREND_LAST_YEAR = 2019


# --------------------------------------------------------------------------- cleaning


def trimmed_wide(wide: DataFrame) -> DataFrame:
    """All 14 columns trimmed, as text."""
    return wide.select(*[F.trim(F.col(c)).alias(c) for c in TEXT_COLUMNS + YEAR_COLUMNS])


def clean_wide_panel(wide: DataFrame, series_names: dict[str, str], drop_all_missing: bool) -> Split:
    """Clean a raw wide export into the long panel.

    Text is trimmed; footer and blank rows (no country code) are dropped, and with
    ``drop_all_missing`` so are rows whose ten cells are all missing (unreadable text is not missing). Exact repeats
    count once; a (country_code, series_code) pair still on several rows is
    quarantined. Series are renamed by code, countries by ``COUNTRY_RENAMES``; the
    kept rows are melted to one row per year with NULL for a missing cell.

    Returns the panel (``kept``) and the quarantined wide rows.
    """
    t = trimmed_wide(wide).filter(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
    if drop_all_missing:
        missing = [is_missing_text(c, MISSING_TOKENS) for c in YEAR_COLUMNS]
        t = t.filter(~reduce(and_, missing))
    split = unique_by_key(t, ["country_code", "series_code"])
    kept = split.kept.select(
        recode("country_name", COUNTRY_RENAMES).alias("country_name"),
        "country_code",
        recode("series_code", series_names, default=F.col("series_name")).alias("series_name"),
        "series_code",
        *YEAR_COLUMNS,
    )
    long = melt(
        kept,
        TEXT_COLUMNS,
        {y: parse_double(f"y{y}", MISSING_TOKENS) for y in YEARS},
        "year",
        "value",
    )
    panel = long.select(*TEXT_COLUMNS, F.col("year").cast("int").alias("year"), F.col("value").cast("double"))
    return Split(panel, split.quarantined)


def indicator_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean long indicator panel (lazy)."""
    return clean_wide_panel(read_table(spark, base_dir, "indicator_wide"), INDICATOR_SERIES_NAMES, True).kept


def gdp_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean long GDP panel (lazy). All-missing rows are kept as ten NULLs."""
    return clean_wide_panel(read_table(spark, base_dir, "gdp_wide"), GDP_SERIES_NAMES, False).kept


def clean_indicator_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: clean the wide indicator export, write the panel as a Parquet table and
    a headered CSV copy (NULL written as ``NULL``), write the quarantined rows, and
    return the written panel."""
    out = out_dir or work_path(spark, base_dir, "indicator_panel")
    split = clean_wide_panel(read_table(spark, base_dir, "indicator_wide"), INDICATOR_SERIES_NAMES, True)
    version, written = write_version({"quarantine": split.quarantined, "panel": split.kept}, out)
    write_csv(written["panel"], f"{out}/{version}/panel_csv")
    publish(spark, out, version)
    return written["panel"]


def clean_gdp_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: clean the wide GDP export, write the long GDP panel and the quarantined
    rows, and return the written panel."""
    out = out_dir or work_path(spark, base_dir, "gdp_panel")
    split = clean_wide_panel(read_table(spark, base_dir, "gdp_wide"), GDP_SERIES_NAMES, False)
    return write_tables({"quarantine": split.quarantined, "panel": split.kept}, out)["panel"]


# --------------------------------------------------------------------------- star schema


@dataclass
class Star:
    fact: DataFrame
    dim_country: DataFrame
    dim_series: DataFrame


def series_goals(panel: DataFrame) -> DataFrame:
    """Series dimension: one row per series code, least name, and its SDG goal."""
    dims = split_star(panel, {"series_code": ["series_name"]})["series_code"]
    return dims.select("series_code", "series_name", recode("series_code", SDG_GOALS, F.lit(None).cast("string")).alias("sdg_goal"))


def star_schema(panel: DataFrame) -> Star:
    """Fact (codes, year, value) with country and series dimensions."""
    dims = split_star(panel, {"country_code": ["country_name"]})
    fact = panel.select("country_code", "series_code", "year", "value")
    return Star(fact, dims["country_code"], series_goals(panel))


def indicator_series_goals(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_goals(indicator_panel(spark, base_dir))


def build_indicator_star(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: write dim_country, dim_series and the fact table, check the keys, publish
    the three together and return the fact table. Raises, and publishes nothing, with a ``ValueError`` when a fact key repeats or
    a fact code has no dimension row."""
    out = out_dir or work_path(spark, base_dir, "star")
    checkpoint_root(spark)
    star = star_schema(indicator_panel(spark, base_dir).checkpoint())
    version, written = write_version({"dim_country": star.dim_country, "dim_series": star.dim_series, "fact": star.fact}, out)
    dc, ds, fact = written.values()
    problems = (
        fact.groupBy("country_code", "series_code", "year").count().filter("count > 1").select(F.lit("repeated key").alias("p"))
        .unionByName(
            fact.join(dc, null_safe_join_cond(fact, dc, ["country_code"]), "left_anti")
            .select(F.lit("country code without dimension row").alias("p"))
        )
        .unionByName(
            fact.join(ds, null_safe_join_cond(fact, ds, ["series_code"]), "left_anti")
            .select(F.lit("series code without dimension row").alias("p"))
        )
        .limit(1)
        .collect()
    )
    if problems:
        raise ValueError(f"star schema check failed: {problems[0]['p']}")
    publish(spark, out, version)
    return fact


def indicator_dimension_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row comparing distinct fact codes, dimension rows and used dimension rows.
    The panel feeds six branches, so it is checkpointed once first."""
    checkpoint_root(spark)
    star = star_schema(indicator_panel(spark, base_dir).checkpoint(eager=True))
    c = reconcile_dimension(star.fact, star.dim_country, "country_code")
    s = reconcile_dimension(star.fact, star.dim_series, "series_code")
    stacked = c.select(F.lit("c").alias("_d"), "*").unionByName(s.select(F.lit("s").alias("_d"), "*"))

    def pick(d, col):
        return F.max(F.when(F.col("_d") == d, F.col(col))).cast("long")

    return stacked.agg(
        pick("c", "n_fact").alias("n_fact_countries"),
        pick("c", "n_dim").alias("n_dim_countries"),
        pick("c", "n_used").alias("n_used_countries"),
        pick("s", "n_fact").alias("n_fact_series"),
        pick("s", "n_dim").alias("n_dim_series"),
        pick("s", "n_used").alias("n_used_series"),
    )


# --------------------------------------------------------------------------- raw profiles


def indicator_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(country_code, series_code) keys of the raw export found on two or more rows."""
    t = trimmed_wide(read_table(spark, base_dir, "indicator_wide"))
    t = t.filter(
        F.col("country_code").isNotNull() & (F.col("country_code") != "")
        & F.col("series_code").isNotNull() & (F.col("series_code") != "")
    )
    return key_violations(t, ["country_code", "series_code"]).select(
        "country_code", "series_code", "n_rows", "n_versions"
    )


def indicator_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells (NULL, empty or '..' after trimming) per column of the raw export."""
    wide = read_table(spark, base_dir, "indicator_wide").select(*TEXT_COLUMNS, *YEAR_COLUMNS)
    return null_counts(wide, lambda c: is_missing_text(c, MISSING_TOKENS))


def indicator_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year column of the raw export: n, mean, std, min, quartiles, max over the
    cells that read as numbers (repeats included, footers excluded)."""
    t = trimmed_wide(read_table(spark, base_dir, "indicator_wide"))
    t = t.filter(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
    long = melt(t, [], {y: parse_double(f"y{y}", MISSING_TOKENS) for y in YEARS}, "year", "value")
    out = describe_long(long.select(F.col("year").cast("int").alias("year"), "value"), "year", "value")
    return out.select("year", "n", "mean", "std", "min", F.col("q25"), F.col("q50"), F.col("q75"), "max")


def indicator_cardinalities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: panel rows, non-NULL values, countries and years with data."""
    p = indicator_panel(spark, base_dir)
    has = F.col("value").isNotNull()
    return p.groupBy("series_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count("value").cast("long").alias("n_values"),
        F.count_distinct(F.when(has, F.col("country_code"))).cast("long").alias("n_countries"),
        F.count_distinct(F.when(has, F.col("year"))).cast("long").alias("n_years"),
    )


# --------------------------------------------------------------------------- reports


def yoy(panel: DataFrame) -> DataFrame:
    """Year-on-year change per (country, series), NULL rows kept, rounded to 4 places."""
    return period_change(panel, ["country_code", "series_code"], "year", "value", digits=4)


def focus_yoy(panel: DataFrame, focus: str = FOCUS_COUNTRY) -> DataFrame:
    return yoy(panel.filter(F.col("country_code") == focus)).select(
        "year", "series_name", "series_code", "value", "yoy_change", "yoy_pct_change"
    )


def peer_yoy(panel: DataFrame) -> DataFrame:
    return yoy(panel).select(
        "year", "series_name", "series_code", "value", "country_code", "yoy_change", "yoy_pct_change"
    )


def focus_yoy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-on-year change of every series of the focus country."""
    return focus_yoy(indicator_panel(spark, base_dir))


def peer_yoy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-on-year change of every series of every country."""
    return peer_yoy(indicator_panel(spark, base_dir))


def trend_summary_of(panel: DataFrame, focus: str = FOCUS_COUNTRY) -> DataFrame:
    """Per series of the focus country over observed values only: year span,
    observed years, mean YoY fraction over consecutive observations (3 places) and
    average change per year between the first and last observation (4 places)."""
    obs = panel.filter((F.col("country_code") == focus) & F.col("value").isNotNull())
    steps = period_change(obs, ["series_code"], "year", "value", digits=None, consecutive_only=False)
    agg = steps.groupBy("series_code").agg(
        F.min("series_name").alias("series_name"),
        F.min("year").alias("y0"),
        F.max("year").alias("y1"),
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("yoy_pct_change").alias("avg_pct"),
        F.min_by("value", "year").alias("v0"),
        F.max_by("value", "year").alias("v1"),
    )
    return agg.select(
        recode("series_code", SDG_GOALS, F.lit(None).cast("string")).alias("sdg_goal"),
        "series_code",
        "series_name",
        (F.col("y1") - F.col("y0") + 1).cast("int").alias("year_span"),
        F.col("n_obs").cast("long").alias("n_obs"),
        round_half_away("avg_pct", 3).alias("avg_yoy_pct_change"),
        round_half_away(
            F.when(F.col("y1") > F.col("y0"), (F.col("v1") - F.col("v0")) / (F.col("y1") - F.col("y0"))), 4
        ).alias("avg_change_per_year"),
    )


def trend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_summary_of(indicator_panel(spark, base_dir))


def peer_pivot_of(panel: DataFrame, peers: list[str] = PEER_COUNTRIES) -> DataFrame:
    """Mean over all years of each series for each peer country, side by side.

    Conditional averages in one aggregation instead of ``pivot``: no extra pass to
    find pivot values and no struct-like column names."""
    aggs = [
        round_half_away(F.avg(F.when(F.col("country_code") == c, F.col("value"))), 2).alias(f"{c.lower()}_avg")
        for c in peers
    ]
    out = panel.groupBy("series_code").agg(F.min("series_name").alias("series_name"), *aggs)
    return out.select(
        recode("series_code", SDG_GOALS, F.lit(None).cast("string")).alias("sdg_goal"),
        "series_code",
        "series_name",
        *[f"{c.lower()}_avg" for c in peers],
    )


def peer_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return peer_pivot_of(indicator_panel(spark, base_dir))


def ranks_of(panel: DataFrame) -> DataFrame:
    """Dense rank of every country within (series, year), 1 best, NULLs removed."""
    r = directional_rank(panel, ["series_code", "year"], "value", "series_code", HIGHER_IS_BETTER)
    return r.select("year", "series_name", "series_code", "country_code", "value", "country_rank")


def indicator_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranks_of(indicator_panel(spark, base_dir))


def country_names(panel: DataFrame) -> DataFrame:
    return split_star(panel, {"country_code": ["country_name"]})["country_code"]


def rank_trend_of(panel: DataFrame, last_year: int = RANK_TREND_LAST_YEAR) -> DataFrame:
    """Average rank of each country across its ranked series, year by year."""
    r = ranks_of(panel).filter(F.col("year") <= last_year)
    agg = r.groupBy("country_code", "year").agg(
        F.avg("country_rank").alias("avg_rank"), F.count(F.lit(1)).cast("long").alias("n_indicators")
    )
    return agg.join(country_names(panel), "country_code", "left").select(
        "country_code",
        "country_name",
        "year",
        "avg_rank",
        "n_indicators",
        highlight("country_code", FOCUS_COUNTRY, FOCUS_LABEL).alias("highlight"),
    )


def rank_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship view: each country's average rank across indicators per year up to 2019."""
    return rank_trend_of(indicator_panel(spark, base_dir))


def overall_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's average rank over all series and years."""
    panel = indicator_panel(spark, base_dir)
    agg = ranks_of(panel).groupBy("country_code").agg(
        F.avg("country_rank").alias("avg_rank"), F.count(F.lit(1)).cast("long").alias("n_ranked")
    )
    return agg.join(country_names(panel), "country_code", "left").select(
        "country_code", "country_name", "avg_rank", "n_ranked",
        highlight("country_code", FOCUS_COUNTRY, FOCUS_LABEL).alias("highlight"),
    )


def focus_performance_of(panel: DataFrame) -> DataFrame:
    f = focus_yoy(panel)
    pct = F.col("yoy_pct_change")
    direction = F.when(pct > 0, "Positive").when(pct < 0, "Negative").otherwise("Zero / NA")
    return f.select(
        "series_code",
        "series_name",
        recode("series_name", INDICATOR_LABELS).alias("indicator_label"),
        "year",
        "value",
        "yoy_pct_change",
        direction.alias("yoy_direction"),
    )


def focus_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Focus country's value and YoY change per series and year with a direction label."""
    return focus_performance_of(indicator_panel(spark, base_dir))


def peer_change_view_of(panel: DataFrame) -> DataFrame:
    p = peer_yoy(panel)
    agg = p.groupBy("country_code", "year").agg(F.avg("yoy_change").alias("avg_yoy_change"))
    return agg.join(country_names(panel), "country_code", "left").select(
        "country_code",
        "country_name",
        "year",
        F.make_date(F.col("year"), F.lit(1), F.lit(1)).alias("period_start"),
        "avg_yoy_change",
        highlight("country_code", FOCUS_COUNTRY, FOCUS_LABEL).alias("highlight"),
    )


def peer_change_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and year, the mean YoY change across series."""
    return peer_change_view_of(indicator_panel(spark, base_dir))


def indicator_vs_gdp_of(panel: DataFrame, gdp: DataFrame) -> DataFrame:
    """Per year: GDP measures beside the mean indicator value.

    Each table is aggregated to one row per year on its own and the small results
    are joined on year, so no row is multiplied by the relationship between tables.
    A literal table of the ten years keeps years without data."""
    spark = panel.sparkSession
    g = gdp.groupBy("year").agg(
        F.avg(F.when(F.col("series_name") == "GDP per capita", F.col("value"))).alias("avg_gdp_per_capita"),
        F.avg(F.when(F.col("series_name") == "GDP per capita growth", F.col("value"))).alias("avg_gdp_growth"),
        F.sum(F.when(F.col("series_name") == "GDP per capita growth", F.col("value"))).alias("sum_gdp_growth"),
    )
    i = panel.groupBy("year").agg(F.avg("value").alias("avg_indicator_value"))
    years = spark.range(YEARS[0], YEARS[-1] + 1).select(F.col("id").cast("int").alias("year"))
    return years.join(g, "year", "left").join(i, "year", "left").select(
        "year", "avg_gdp_per_capita", "avg_gdp_growth", "sum_gdp_growth", "avg_indicator_value"
    )


def indicator_vs_gdp(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_vs_gdp_of(indicator_panel(spark, base_dir), gdp_panel(spark, base_dir))


# --------------------------------------------------------------------------- oracle SQL


def _sql_num(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} = '..' THEN NULL "
        f"WHEN isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END"
    )


def _sql_case(col: str, mapping: dict[str, str], default: str) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {whens} ELSE {default} END"


def _panel_ctes(table: str, series_names: dict[str, str], drop_all_missing: bool, name: str) -> str:
    trims = ", ".join(f"trim({c}) AS {c}" for c in TEXT_COLUMNS + YEAR_COLUMNS)
    all_missing = " AND ".join(f"coalesce({c}, '') IN ('', '..')" for c in YEAR_COLUMNS)
    extra = f" AND NOT ({all_missing})" if drop_all_missing else ""
    unions = " UNION ALL ".join(
        f"SELECT country_name, country_code, series_name, series_code, {y} AS year, {_sql_num(f'y{y}')} AS value FROM {name}_named"
        for y in YEARS
    )
    return f"""
{name}_t AS (SELECT {trims} FROM {table}),
{name}_f AS (SELECT * FROM {name}_t WHERE country_code IS NOT NULL AND country_code <> ''{extra}),
{name}_d AS (SELECT DISTINCT * FROM {name}_f),
{name}_one AS (SELECT country_code, series_code FROM {name}_d GROUP BY country_code, series_code HAVING count(*) = 1),
{name}_k AS (SELECT d.* FROM {name}_d d JOIN {name}_one o
    ON d.country_code IS NOT DISTINCT FROM o.country_code AND d.series_code IS NOT DISTINCT FROM o.series_code),
{name}_named AS (SELECT {_sql_case('country_name', COUNTRY_RENAMES, 'country_name')} AS country_name, country_code,
    {_sql_case('series_code', series_names, 'series_name')} AS series_name, series_code, {', '.join(YEAR_COLUMNS)}
    FROM {name}_k),
{name} AS (SELECT country_name, country_code, series_name, series_code, CAST(year AS INTEGER) AS year,
    CAST(value AS DOUBLE) AS value FROM ({unions}))"""


PANEL_CTES = _panel_ctes("indicator_wide", INDICATOR_SERIES_NAMES, True, "panel")
GDP_CTES = _panel_ctes("gdp_wide", GDP_SERIES_NAMES, False, "gdp")
GOAL_SQL = _sql_case("series_code", SDG_GOALS, "NULL")
_HIGHER_SQL = "series_code IN (" + ", ".join(f"'{c}'" for c in HIGHER_IS_BETTER) + ")"
RANK_ORDER_SQL = f"CASE WHEN {_HIGHER_SQL} THEN value END DESC NULLS LAST, CASE WHEN {_HIGHER_SQL} THEN NULL ELSE value END NULLS LAST"
YOY_CTES = """
yoy AS (SELECT *, CASE WHEN lag(year) OVER w = year - 1 THEN lag(value) OVER w END AS prev
    FROM panel WINDOW w AS (PARTITION BY country_code, series_code ORDER BY year)),
yoy_r AS (SELECT *, round(value - prev, 4) AS yoy_change,
    round(CASE WHEN prev <> 0 THEN (value - prev) / prev END, 4) AS yoy_pct_change FROM yoy)"""
RANK_CTES = f"""
ranks AS (SELECT year, series_name, series_code, country_code, value,
    CAST(dense_rank() OVER (PARTITION BY series_code, year ORDER BY {RANK_ORDER_SQL}) AS INTEGER) AS country_rank
    FROM panel WHERE value IS NOT NULL),
names AS (SELECT country_code, min(country_name) AS country_name FROM panel GROUP BY country_code)"""

CLEAN_INDICATOR_PANEL_SQL = f"WITH {PANEL_CTES}\nSELECT * FROM panel"
CLEAN_GDP_PANEL_SQL = f"WITH {GDP_CTES}\nSELECT * FROM gdp"
BUILD_INDICATOR_STAR_SQL = f"WITH {PANEL_CTES}\nSELECT country_code, series_code, year, value FROM panel"
INDICATOR_SERIES_GOALS_SQL = f"""WITH {PANEL_CTES}
SELECT series_code, min(series_name) AS series_name, {GOAL_SQL} AS sdg_goal FROM panel GROUP BY series_code"""
INDICATOR_KEY_VIOLATIONS_SQL = f"""WITH t AS (SELECT {', '.join(f'trim({c}) AS {c}' for c in TEXT_COLUMNS + YEAR_COLUMNS)} FROM indicator_wide),
f AS (SELECT * FROM t WHERE country_code IS NOT NULL AND country_code <> '' AND series_code IS NOT NULL AND series_code <> ''),
v AS (SELECT DISTINCT * FROM f)
SELECT country_code, series_code, CAST((SELECT count(*) FROM f WHERE f.country_code = g.country_code AND f.series_code = g.series_code) AS BIGINT) AS n_rows,
    CAST(count(*) AS BIGINT) AS n_versions
FROM v g GROUP BY country_code, series_code
HAVING (SELECT count(*) FROM f WHERE f.country_code = g.country_code AND f.series_code = g.series_code) >= 2"""
INDICATOR_DIMENSION_RECONCILE_SQL = f"""WITH {PANEL_CTES},
dc AS (SELECT country_code FROM panel GROUP BY country_code),
ds AS (SELECT series_code FROM panel GROUP BY series_code)
SELECT CAST((SELECT count(*) FROM (SELECT DISTINCT country_code FROM panel)) AS BIGINT) AS n_fact_countries,
    CAST((SELECT count(*) FROM dc) AS BIGINT) AS n_dim_countries,
    CAST((SELECT count(*) FROM dc WHERE EXISTS (SELECT 1 FROM panel p WHERE p.country_code IS NOT DISTINCT FROM dc.country_code))
        AS BIGINT) AS n_used_countries,
    CAST((SELECT count(*) FROM (SELECT DISTINCT series_code FROM panel)) AS BIGINT) AS n_fact_series,
    CAST((SELECT count(*) FROM ds) AS BIGINT) AS n_dim_series,
    CAST((SELECT count(*) FROM ds WHERE EXISTS (SELECT 1 FROM panel p WHERE p.series_code IS NOT DISTINCT FROM ds.series_code))
        AS BIGINT) AS n_used_series"""
INDICATOR_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '' OR trim({c}) = '..') AS BIGINT) AS n_missing FROM indicator_wide"
    for c in TEXT_COLUMNS + YEAR_COLUMNS
)
INDICATOR_DESCRIBE_SQL = "WITH t AS (SELECT * FROM indicator_wide WHERE trim(country_code) <> ''),\nv AS (" + " UNION ALL ".join(
    f"SELECT {y} AS year, {_sql_num(f'trim(y{y})')} AS value FROM t" for y in YEARS
) + """)
SELECT CAST(year AS INTEGER) AS year, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean,
    CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM v WHERE value IS NOT NULL GROUP BY year"""
INDICATOR_CARDINALITIES_SQL = f"""WITH {PANEL_CTES}
SELECT series_code, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(value) AS BIGINT) AS n_values,
    CAST(count(DISTINCT CASE WHEN value IS NOT NULL THEN country_code END) AS BIGINT) AS n_countries,
    CAST(count(DISTINCT CASE WHEN value IS NOT NULL THEN year END) AS BIGINT) AS n_years
FROM panel GROUP BY series_code"""
FOCUS_YOY_REPORT_SQL = f"""WITH {PANEL_CTES},{YOY_CTES}
SELECT year, series_name, series_code, value, yoy_change, yoy_pct_change FROM yoy_r WHERE country_code = '{FOCUS_COUNTRY}'"""
PEER_YOY_REPORT_SQL = f"""WITH {PANEL_CTES},{YOY_CTES}
SELECT year, series_name, series_code, value, country_code, yoy_change, yoy_pct_change FROM yoy_r"""
TREND_SUMMARY_SQL = f"""WITH {PANEL_CTES},
o AS (SELECT *, lag(value) OVER (PARTITION BY series_code ORDER BY year) AS prev
    FROM panel WHERE country_code = '{FOCUS_COUNTRY}' AND value IS NOT NULL)
SELECT {GOAL_SQL} AS sdg_goal, series_code, min(series_name) AS series_name,
    CAST(max(year) - min(year) + 1 AS INTEGER) AS year_span, CAST(count(*) AS BIGINT) AS n_obs,
    round(avg(CASE WHEN prev <> 0 THEN (value - prev) / prev END), 3) AS avg_yoy_pct_change,
    round(CASE WHEN max(year) > min(year) THEN (arg_max(value, year) - arg_min(value, year)) / (max(year) - min(year)) END, 4)
        AS avg_change_per_year
FROM o GROUP BY series_code"""
PEER_PIVOT_SQL = f"""WITH {PANEL_CTES}
SELECT {GOAL_SQL} AS sdg_goal, series_code, min(series_name) AS series_name,
    {', '.join(f"round(avg(CASE WHEN country_code = '{c}' THEN value END), 2) AS {c.lower()}_avg" for c in PEER_COUNTRIES)}
FROM panel GROUP BY series_code"""
INDICATOR_RANKS_SQL = f"WITH {PANEL_CTES},{RANK_CTES}\nSELECT * FROM ranks"
RANK_TREND_SQL = f"""WITH {PANEL_CTES},{RANK_CTES}
SELECT r.country_code, n.country_name, r.year, avg(r.country_rank) AS avg_rank, CAST(count(*) AS BIGINT) AS n_indicators,
    CASE WHEN r.country_code = '{FOCUS_COUNTRY}' THEN '{FOCUS_LABEL}' ELSE 'Other' END AS highlight
FROM ranks r LEFT JOIN names n ON r.country_code = n.country_code
WHERE r.year <= {RANK_TREND_LAST_YEAR} GROUP BY r.country_code, n.country_name, r.year"""
OVERALL_RANK_SQL = f"""WITH {PANEL_CTES},{RANK_CTES}
SELECT r.country_code, n.country_name, avg(r.country_rank) AS avg_rank, CAST(count(*) AS BIGINT) AS n_ranked,
    CASE WHEN r.country_code = '{FOCUS_COUNTRY}' THEN '{FOCUS_LABEL}' ELSE 'Other' END AS highlight
FROM ranks r LEFT JOIN names n ON r.country_code = n.country_code GROUP BY r.country_code, n.country_name"""
FOCUS_PERFORMANCE_SQL = f"""WITH {PANEL_CTES},{YOY_CTES}
SELECT series_code, series_name, {_sql_case('series_name', INDICATOR_LABELS, 'series_name')} AS indicator_label, year, value,
    yoy_pct_change, CASE WHEN yoy_pct_change > 0 THEN 'Positive' WHEN yoy_pct_change < 0 THEN 'Negative' ELSE 'Zero / NA' END
    AS yoy_direction
FROM yoy_r WHERE country_code = '{FOCUS_COUNTRY}'"""
PEER_CHANGE_VIEW_SQL = f"""WITH {PANEL_CTES},{YOY_CTES},
names AS (SELECT country_code, min(country_name) AS country_name FROM panel GROUP BY country_code)
SELECT y.country_code, n.country_name, y.year, make_date(y.year, 1, 1) AS period_start, avg(y.yoy_change) AS avg_yoy_change,
    CASE WHEN y.country_code = '{FOCUS_COUNTRY}' THEN '{FOCUS_LABEL}' ELSE 'Other' END AS highlight
FROM yoy_r y LEFT JOIN names n ON y.country_code = n.country_code GROUP BY y.country_code, n.country_name, y.year"""
INDICATOR_VS_GDP_SQL = f"""WITH {PANEL_CTES},{GDP_CTES},
years AS (SELECT CAST(range AS INTEGER) AS year FROM range({YEARS[0]}, {YEARS[-1] + 1})),
g AS (SELECT year, avg(CASE WHEN series_name = 'GDP per capita' THEN value END) AS avg_gdp_per_capita,
    avg(CASE WHEN series_name = 'GDP per capita growth' THEN value END) AS avg_gdp_growth,
    sum(CASE WHEN series_name = 'GDP per capita growth' THEN value END) AS sum_gdp_growth FROM gdp GROUP BY year),
i AS (SELECT year, avg(value) AS avg_indicator_value FROM panel GROUP BY year)
SELECT years.year, g.avg_gdp_per_capita, g.avg_gdp_growth, g.sum_gdp_growth, i.avg_indicator_value
FROM years LEFT JOIN g ON years.year = g.year LEFT JOIN i ON years.year = i.year"""
