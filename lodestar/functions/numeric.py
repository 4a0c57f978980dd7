"""Numeric and text Column expressions. All are built-in Spark expressions (no UDFs),
so they stay inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    c = col_of(c)
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


#: Decimal or exponent notation. Java's own parser also takes type suffixes and hexadecimal.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_double(text, missing_tokens: tuple[str, ...] = ("..",)) -> Column:
    """Trimmed text to a finite double; empty text, listed tokens, NaN, infinities and
    anything that is not in decimal or exponent notation give NULL."""
    number = F.regexp_extract(F.trim(col_of(text)), NUMBER, 0)  # empty without a match
    for token in filter(re.compile(NUMBER).match, missing_tokens):
        number = F.nullif(number, F.lit(token))
    value = number.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def parse_int(text) -> Column:
    """Like ``parse_double``, without the decimals; NULL for what a 32-bit integer cannot hold."""
    return parse_double(text, ()).try_cast("int")


def is_missing_text(text, missing_tokens: tuple[str, ...] = ("..",)) -> Column:
    """True when the trimmed text is NULL, empty or one of ``missing_tokens``."""
    return F.coalesce(F.trim(col_of(text)), F.lit("")).isin("", *missing_tokens)


def round_half_away(c, digits: int) -> Column:
    """Round half away from zero to ``digits`` places (Spark's ``round`` is HALF_UP)."""
    return F.round(col_of(c), digits)


def safe_ratio(num, den) -> Column:
    """``num / den`` with NULL for a zero or NULL denominator."""
    return F.try_divide(col_of(num), F.nullif(col_of(den), F.lit(0.0)))


def wrap_360(c) -> Column:
    """One step of longitude wrapping into 0-360: negatives get +360."""
    c = col_of(c)
    return F.when(c < 0, c + 360.0).otherwise(c)


def wrap_strike(c) -> Column:
    """Strike normalisation: minus 360 when above 180, then plus 360 when negative."""
    c = col_of(c)
    s = F.when(c > 180, c - 360.0).otherwise(c)
    return F.when(s < 0, s + 360.0).otherwise(s)


def snap(c, step: float = 0.05) -> Column:
    """Nearest multiple of ``step``, ties to even."""
    return F.rint(col_of(c) / step) * step


def grid_key(c, decimals: int = 2) -> Column:
    """Integer key of a coordinate rounded to ``decimals`` places, for exact equi-joins
    of floating-point grid coordinates."""
    return F.rint(col_of(c) * (10 ** decimals)).cast("long")


def decimal_year_to_date(t) -> Column:
    """Decimal year to a calendar date: 1 January of floor(t) plus round(frac * days)
    days (half to even), days being 366 in Gregorian leap years, else 365. The result
    can roll into the next year. NULL outside the years 0 to 9999."""
    t = F.when((col_of(t) >= 0) & (col_of(t) < 10_000), col_of(t))
    year = F.floor(t).cast("int")
    frac = t - F.floor(t)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days = F.when(leap, F.lit(366.0)).otherwise(F.lit(365.0))
    offset = F.rint(frac * days).cast("int")
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), offset)


def highlight(c, focus: str, label: str, other: str = "Other") -> Column:
    """``label`` for the focus member, ``other`` for every other value."""
    return F.when(col_of(c) == F.lit(focus), F.lit(label)).otherwise(F.lit(other))


def recode(c, mapping: dict[str, str], default: Column | None = None) -> Column:
    """Whole-value replacement through a literal map; unmapped values keep their value
    (or take ``default``)."""
    c = col_of(c)
    if not mapping:
        return c if default is None else default
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, c), c if default is None else default)
