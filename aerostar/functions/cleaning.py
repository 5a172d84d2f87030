"""Cleaning rules of the base model, as column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parameter names of each category; matching is case-sensitive and exact.
CATEGORY_NAMES = {
    "pollutant": ["pm1", "pm10", "pm25", "no2", "so2", "nox", "no", "o3"],
    "weather": ["temperature", "relativehumidity"],
    "particle_count": ["um003"],
}
KNOWN_PARAMETERS = [n for names in CATEGORY_NAMES.values() for n in names]

# Kelvin offset of the Celsius scale.
KELVIN_OFFSET = Decimal("273.15")

# Readings older than this, relative to the weather observation, are inactive.
MAX_SENSOR_AGE = "INTERVAL 1 DAY"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sensor_status(measured, observed, max_age: str = MAX_SENSOR_AGE) -> Column:
    """'inactive' when measured before observed minus ``max_age``, else 'active'.

    Exactly ``max_age`` old is still active, and so is a NULL on either side.
    """
    stale = _col(measured) < (_col(observed) - F.expr(max_age))
    return F.when(stale, F.lit("inactive")).otherwise(F.lit("active"))


def round_coordinate(c, places: int = 4) -> Column:
    """Round in decimal arithmetic (ties away from zero), returned as double."""
    return F.round(_col(c).try_cast("decimal(20,10)"), places).cast("double")


def parameter_category(name) -> Column:
    """Category of a parameter name; anything unlisted (NULL included) is 'other'."""
    n = _col(name)
    expr = None
    for category, names in CATEGORY_NAMES.items():
        cond = n.isin(*names)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit("other"))


def kelvin_to_celsius(c, places: int = 2) -> Column:
    """Kelvin to Celsius in exact decimal arithmetic, rounded half away from zero."""
    k = _col(c).try_cast("decimal(20,10)")
    return F.round(k - F.lit(KELVIN_OFFSET).cast("decimal(20,10)"), places).cast("double")
