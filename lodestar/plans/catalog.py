"""Focal-mechanism catalog: fixed-width five-line records to one typed row per event.

Input rows are text lines (source_file, line_no, line). Record k of a file is lines
5k+1 ... 5k+5, so a record is found by arithmetic on line_no and assembled with one
``groupBy`` of conditional aggregates: no ordering of lines, no whole file in one
task, and a delivery split across files or batches assembles the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.geo import great_circle_km
from lodestar.functions.numeric import parse_double
from lodestar.sources.sinks import current_version, work_path, write_tables
from lodestar.sources.tables import read_table

LINES_PER_RECORD = 5
LINES = [f"l{p}" for p in range(1, LINES_PER_RECORD + 1)]
# Characters (1-based, inclusive) of the fields on each record line.
FIELDS_LINE1 = {"date_text": (6, 15), "lat": (28, 33), "lon": (35, 41), "depth": (43, 47), "magnitudes": (49, 55), "location": (57, 80)}
FIELDS_LINE2 = {"event_id": (1, 16)}
FIELDS_LINE5 = {"planes": (58, 80)}
PLANE_COLUMNS = ["strike_1", "dip_1", "rake_1", "strike_2", "dip_2", "rake_2"]
EVENT_COLUMNS = [
    "source_file", "record_no", "event_id", "date_text", "event_date", "lat", "lon", "depth", "mb", "ms",
    "location", *PLANE_COLUMNS,
]


def fixed_width(line, start: int, end: int) -> Column:
    """Characters ``start`` to ``end`` (1-based, inclusive), trimmed; NULL when blank."""
    t = F.trim(F.substring(line, start, end - start + 1))
    return F.when(t != "", t)


def partial_records(lines: DataFrame) -> DataFrame:
    """Each line as a record with that line alone: its place among l1..l5, the others NULL."""
    position = F.pmod(F.col("line_no") - 1, F.lit(LINES_PER_RECORD)) + 1
    return lines.select(
        "source_file",
        F.floor((F.col("line_no") - 1) / LINES_PER_RECORD).cast("long").alias("record_no"),
        F.col("line_no").alias("first_line_no"),
        *[F.when(position == p, F.col("line")).alias(c) for p, c in enumerate(LINES, 1)],
    )


def merge_records(parts: DataFrame) -> DataFrame:
    """One row per (source_file, record_no) from its parts, with the number of lines present.

    Rows with the same file and line number are copies, so ``max`` picks the line and
    repeats change nothing: one aggregation, combined before its shuffle, does it all."""
    merged = parts.groupBy("source_file", "record_no").agg(F.min("first_line_no").alias("first_line_no"), *[F.max(c).alias(c) for c in LINES])
    return merged.withColumn("n_lines", sum((F.col(c).isNotNull().cast("int") for c in LINES), F.lit(0)))


def parse_records(records: DataFrame) -> DataFrame:
    """Typed event rows from complete records (all on the JVM, one projection)."""
    l1, l2, l5 = F.col("l1"), F.col("l2"), F.col("l5")
    mags = fixed_width(l1, *FIELDS_LINE1["magnitudes"])
    blank = F.instr(mags, " ")
    mb_text = F.when(blank > 0, F.substring(mags, F.lit(1), blank - 1)).otherwise(mags)
    ms_text = F.when(blank > 0, F.trim(F.substring(mags, blank + 1, F.lit(100))))
    planes = F.split(fixed_width(l5, *FIELDS_LINE5["planes"]), r"\s+")
    date_text = fixed_width(l1, *FIELDS_LINE1["date_text"])
    return records.select(
        "source_file",
        "record_no",
        fixed_width(l2, *FIELDS_LINE2["event_id"]).alias("event_id"),
        date_text.alias("date_text"),
        F.try_to_date(date_text, "yyyy/MM/dd").alias("event_date"),
        parse_double(fixed_width(l1, *FIELDS_LINE1["lat"]), ()).alias("lat"),
        parse_double(fixed_width(l1, *FIELDS_LINE1["lon"]), ()).alias("lon"),
        parse_double(fixed_width(l1, *FIELDS_LINE1["depth"]), ()).alias("depth"),
        parse_double(mb_text, ()).alias("mb"),
        parse_double(ms_text, ()).alias("ms"),
        fixed_width(l1, *FIELDS_LINE1["location"]).alias("location"),
        *[parse_double(F.get(planes, i), ()).alias(c) for i, c in enumerate(PLANE_COLUMNS)],
    )


def split_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed complete records, incomplete-record report) from raw lines."""
    return split_merged(merge_records(partial_records(lines)))


def split_merged(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same from records that are already merged."""
    complete = parse_records(recs.filter(F.col("n_lines") == LINES_PER_RECORD))
    incomplete = recs.filter(F.col("n_lines") < LINES_PER_RECORD).select(
        "source_file", "record_no", "n_lines", "first_line_no"
    )
    return complete, incomplete


def latest_per_event(events: DataFrame) -> DataFrame:
    """One row per event_id: the record of the greatest source_file, then record_no.

    ``max`` of a struct led by (source_file, record_no) is the whole rule, computed
    as a partial aggregate, so an event delivered many times is combined map-side."""
    rest = [c for c in EVENT_COLUMNS if c not in ("source_file", "record_no")]
    keyed = events.filter(F.col("event_id").isNotNull() & (F.col("event_id") != ""))
    best = keyed.groupBy("event_id").agg(F.max(F.struct("source_file", "record_no", *rest)).alias("_r"))
    return best.select("_r.*").select(*EVENT_COLUMNS)


def upsert_events(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The current event table merged with new records by event_id, the later
    (source_file, record_no) winning; merging the same updates again changes nothing."""
    merged = updates if current is None else current.select(*EVENT_COLUMNS).unionByName(updates.select(*EVENT_COLUMNS))
    return latest_per_event(merged)


def catalog_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed complete records (lazy)."""
    return split_records(read_table(spark, base_dir, "catalog_lines"))[0]


def latest_events(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Current row per event (lazy). A job that has merged the catalog's records already passes them as ``records``."""
    return latest_per_event(catalog_events(spark, base_dir) if records is None else split_merged(records)[0])


def parse_focal_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: parse the catalog, write the incomplete-record report and the parsed
    event table, and return the written event table."""
    out = out_dir or work_path(spark, base_dir, "catalog")
    complete, incomplete = split_records(read_table(spark, base_dir, "catalog_lines"))
    return write_tables({"incomplete_records": incomplete, "events": complete}, out)["events"]


def catalog_incomplete_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that lack some of their five lines."""
    return split_records(read_table(spark, base_dir, "catalog_lines"))[1]


def catalog_latest_events(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Job: upsert this catalog into the current event table by event_id (later
    files replace earlier solutions) and return the table."""
    path = table_path or work_path(spark, base_dir, "current_events")
    version = current_version(spark, path)
    current = spark.read.parquet(f"{version}/events") if version else None
    merged = upsert_events(current, catalog_events(spark, base_dir))
    return write_tables({"events": merged}, path)["events"]


def is_thrust(lon=(135.0, 155.0), lat=(38.0, 48.0), rake=(70.0, 110.0), max_depth=50.0) -> Column:
    """True for shallow thrust events in the box; both rakes lie strictly inside ``rake``."""
    c = F.col
    return (
        c("lon").between(*lon) & c("lat").between(*lat)
        & (c("rake_1") > rake[0]) & (c("rake_1") < rake[1])
        & (c("rake_2") > rake[0]) & (c("rake_2") < rake[1])
        & (c("depth") <= max_depth)
    )


def is_large(at_least: float = 5.0) -> Column:
    """True from magnitude ``at_least`` on either scale; 0.0 means no estimate and never qualifies."""
    mb, ms = F.col("mb"), F.col("ms")
    return ((mb >= at_least) & (mb != 0.0)) | ((ms >= at_least) & (ms != 0.0))


def thrust_of(latest: DataFrame) -> DataFrame:
    """Shallow thrust events in the study box, with the shallower-dipping plane.

    Plane 1 is chosen when its dip is smaller, otherwise plane 2 (a tie picks plane 2).
    NULL tested fields drop a row."""
    c = F.col
    first = c("dip_1") < c("dip_2")
    return latest.filter(is_thrust()).select(
        "event_id", "event_date", "lat", "lon", "depth", "mb", "ms", "location",
        F.when(first, c("strike_1")).otherwise(c("strike_2")).alias("strike"),
        F.when(first, c("dip_1")).otherwise(c("dip_2")).alias("dip"),
        F.when(first, c("rake_1")).otherwise(c("rake_2")).alias("rake"),
    )


def thrust_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shallow thrust earthquakes in the study box with the shallower fault plane."""
    return thrust_of(latest_events(spark, base_dir))


def catalog_large_events(spark: SparkSession, base_dir: str, at_least: float = 5.0) -> DataFrame:
    """Events of magnitude ``at_least`` or more on the body-wave or surface-wave
    scale."""
    return latest_events(spark, base_dir).filter(is_large(at_least)).select("event_id", "event_date", "lat", "lon", "depth", "mb", "ms")


def solution_history(events: DataFrame) -> DataFrame:
    """Every version of each event's solution, numbered in the order of publication.

    Neighbouring records of an event with equal solutions are one version. It is valid
    from its first record's file to the next version's; ``shift_km`` tells how far it
    moved the event."""
    solution = [c for c in EVENT_COLUMNS if c not in ("source_file", "record_no", "event_id")]
    in_order = Window.partitionBy("event_id").orderBy("source_file", "record_no")
    events = events.filter(F.col("event_id").isNotNull() & (F.col("event_id") != "")).withColumn("_solution", F.struct(*solution))
    changed = ~F.col("_solution").eqNullSafe(F.lag("_solution").over(in_order))
    versions = events.withColumn("_changed", changed).filter("_changed")
    before, after = F.lag(F.struct("lat", "lon")).over(in_order), F.lead("source_file").over(in_order)
    versions = versions.select("*", F.row_number().over(in_order).alias("version"), before.alias("_before"), after.alias("valid_to"))
    return versions.select(
        "event_id", "version", F.col("source_file").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *solution, great_circle_km("_before.lon", "_before.lat", "lon", "lat").alias("shift_km"),
    )


def catalog_solution_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: write the history of all published solutions of each event and return it."""
    return write_tables({"history": solution_history(catalog_events(spark, base_dir))}, work_path(spark, base_dir, "catalog_history"))["history"]


def monthly_seismicity(events: DataFrame) -> DataFrame:
    """Events, large events, thrust events and greatest body-wave magnitude per month."""
    month = F.trunc("event_date", "month").alias("month")
    return events.filter(F.col("event_date").isNotNull()).groupBy(month).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(is_large()).alias("n_large"), F.count_if(is_thrust()).alias("n_thrust"),
        F.max(F.nullif("mb", F.lit(0.0))).alias("max_mb"),
    )


# --------------------------------------------------------------------------- oracle SQL

_LINES_SQL = """lines AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line FROM catalog_lines),
numbered AS (SELECT source_file, line_no, CAST(floor((line_no - 1) / 5) AS BIGINT) AS record_no,
    CAST(((line_no - 1) % 5 + 5) % 5 + 1 AS INTEGER) AS position, line FROM lines),
recs AS (SELECT source_file, record_no, max(CASE WHEN position = 1 THEN line END) AS l1,
    max(CASE WHEN position = 2 THEN line END) AS l2, max(CASE WHEN position = 5 THEN line END) AS l5,
    CAST(count(DISTINCT position) AS INTEGER) AS n_lines, min(line_no) AS first_line_no
    FROM numbered GROUP BY source_file, record_no)"""


def _fw(line: str, a: int, b: int) -> str:
    return f"nullif(trim(substr({line}, {a}, {b - a + 1})), '')"


def _num(t: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"


_MAGS = _fw("l1", 49, 55)
_PLANES = f"string_split_regex({_fw('l5', 58, 80)}, '\\s+')"
_PARSED_SQL = f"""parsed AS (SELECT source_file, record_no, {_fw('l2', 1, 16)} AS event_id, {_fw('l1', 6, 15)} AS date_text,
    TRY_CAST(try_strptime({_fw('l1', 6, 15)}, '%Y/%m/%d') AS DATE) AS event_date,
    {_num(_fw('l1', 28, 33))} AS lat, {_num(_fw('l1', 35, 41))} AS lon, {_num(_fw('l1', 43, 47))} AS depth,
    {_num(f"CASE WHEN strpos({_MAGS}, ' ') > 0 THEN substr({_MAGS}, 1, strpos({_MAGS}, ' ') - 1) ELSE {_MAGS} END")} AS mb,
    {_num(f"CASE WHEN strpos({_MAGS}, ' ') > 0 THEN trim(substr({_MAGS}, strpos({_MAGS}, ' ') + 1)) END")} AS ms,
    {_fw('l1', 57, 80)} AS location,
    {', '.join(f"{_num(f'{_PLANES}[{i + 1}]')} AS {c}" for i, c in enumerate(PLANE_COLUMNS))}
    FROM recs WHERE n_lines = 5)"""
_LATEST_SQL = """latest AS (SELECT * FROM parsed WHERE event_id IS NOT NULL AND event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY source_file DESC, record_no DESC) = 1)"""

PARSE_FOCAL_CATALOG_SQL = f"WITH {_LINES_SQL},\n{_PARSED_SQL}\nSELECT * FROM parsed"
CATALOG_INCOMPLETE_RECORDS_SQL = f"""WITH {_LINES_SQL}
SELECT source_file, record_no, n_lines, first_line_no FROM recs WHERE n_lines < 5"""
CATALOG_LATEST_EVENTS_SQL = f"WITH {_LINES_SQL},\n{_PARSED_SQL},\n{_LATEST_SQL}\nSELECT * FROM latest"
THRUST_EVENTS_SQL = f"""WITH {_LINES_SQL},\n{_PARSED_SQL},\n{_LATEST_SQL}
SELECT event_id, event_date, lat, lon, depth, mb, ms, location,
    CASE WHEN dip_1 < dip_2 THEN strike_1 ELSE strike_2 END AS strike,
    CASE WHEN dip_1 < dip_2 THEN dip_1 ELSE dip_2 END AS dip,
    CASE WHEN dip_1 < dip_2 THEN rake_1 ELSE rake_2 END AS rake
FROM latest WHERE lon BETWEEN 135 AND 155 AND lat BETWEEN 38 AND 48 AND rake_1 > 70 AND rake_1 < 110
    AND rake_2 > 70 AND rake_2 < 110 AND depth <= 50"""
CATALOG_LARGE_EVENTS_SQL = f"""WITH {_LINES_SQL},\n{_PARSED_SQL},\n{_LATEST_SQL}
SELECT event_id, event_date, lat, lon, depth, mb, ms FROM latest
WHERE (mb >= 5 AND mb <> 0) OR (ms >= 5 AND ms <> 0)"""
_SOLUTION = [c for c in EVENT_COLUMNS if c not in ("source_file", "record_no", "event_id")]
_SOLUTION_ROW = f"row({', '.join(_SOLUTION)})"
CATALOG_SOLUTION_HISTORY_SQL = f"""WITH {_LINES_SQL},\n{_PARSED_SQL},
c AS (SELECT *, lag({_SOLUTION_ROW}) OVER w AS before, row_number() OVER w AS nr FROM parsed WHERE event_id <> ''
    WINDOW w AS (PARTITION BY event_id ORDER BY source_file, record_no)),
v AS (SELECT *, row_number() OVER w AS version, lead(source_file) OVER w AS valid_to, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM c WHERE nr = 1 OR {_SOLUTION_ROW} IS DISTINCT FROM before WINDOW w AS (PARTITION BY event_id ORDER BY source_file, record_no))
SELECT event_id, CAST(version AS INTEGER) AS version, source_file AS valid_from, valid_to, valid_to IS NULL AS is_current,
    {', '.join(_SOLUTION)}, CASE WHEN lat0 + lon0 + lat + lon IS NOT NULL THEN 2 * 6371.010 * asin(least(1, sqrt(pow(sin(radians(lat - lat0) / 2), 2)
    + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) END AS shift_km
FROM v"""
SEISMICITY_STREAM_MONTHLY_SQL = f"""WITH {_LINES_SQL},\n{_PARSED_SQL},\n{_LATEST_SQL}
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS n_events, count(*) FILTER (WHERE mb >= 5 OR ms >= 5) AS n_large,
    count(*) FILTER (WHERE lon BETWEEN 135 AND 155 AND lat BETWEEN 38 AND 48 AND rake_1 > 70 AND rake_1 < 110
        AND rake_2 > 70 AND rake_2 < 110 AND depth <= 50) AS n_thrust, max(nullif(mb, 0)) AS max_mb
FROM latest WHERE event_date IS NOT NULL GROUP BY 1"""
