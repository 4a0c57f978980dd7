"""Column expressions: numeric helpers, geodesy and small dense vectors."""

from lodestar.functions.geo import (
    bearing_360,
    convergence_components,
    geodesic_km,
    great_circle_km,
    signed_azimuth,
    slip_vector,
    trench_components,
)
from lodestar.functions.numeric import (
    decimal_year_to_date,
    finite_or_null,
    grid_key,
    highlight,
    is_missing_text,
    parse_double,
    recode,
    round_half_away,
    safe_ratio,
    snap,
    wrap_360,
    wrap_strike,
)

__all__ = [
    "bearing_360", "convergence_components", "geodesic_km", "great_circle_km", "signed_azimuth",
    "slip_vector", "trench_components", "decimal_year_to_date", "finite_or_null", "grid_key",
    "highlight", "is_missing_text", "parse_double", "recode", "round_half_away", "safe_ratio",
    "snap", "wrap_360", "wrap_strike",
]
