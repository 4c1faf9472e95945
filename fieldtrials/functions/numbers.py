"""Numeric cell parsing, unit conversion and display rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional '.' part, and
# an optional exponent.  Decimal commas, 'NaN', 'Infinity' and tokens fail.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number written without a decimal point.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# White space at either end of a cell.
EDGE_SPACE = r"^\s+|\s+$"
SPACES = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove white space (blanks, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c).cast("string"), EDGE_SPACE, "")


def _trimmed_number(c) -> Column:
    """As :func:`trim_space` for cells that hold a number, without the cost of a pattern."""
    return F.btrim(_col(c).cast("string"), F.lit(SPACES))


def parse_decimal(c) -> Column:
    """Read a hand-typed cell as a double; anything but a plain number is NULL."""
    s = _trimmed_number(c)
    return _finite(F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double")))


def _finite(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_whole(c) -> Column:
    """Read a hand-typed cell as a whole number (bigint); anything else is NULL."""
    s = _trimmed_number(c)
    return F.when(s.rlike(WHOLE_PATTERN), s.try_cast("bigint"))


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that comparisons such as ``> 0`` fail on it."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def convert_yield(grams, is_prior, loc,
                  prior_factor: float = 0.033,
                  current_factor: float = 0.0228,
                  site_factors: dict | None = None) -> Column:
    """Plot yield in grams to bushels per acre.

    Prior-season plots use one factor; current-season plots use a per-site
    factor where one is given (the sites with other plot sizes) and the
    default otherwise, a NULL site included.
    """
    if site_factors is None:
        site_factors = {"KNS": 0.0252, "LVR": 0.0252}
    g = _col(grams)
    current = F.lit(current_factor)
    for site, factor in site_factors.items():
        current = F.when(_col(loc) == F.lit(site), F.lit(factor)).otherwise(current)
    factor = F.when(_col(is_prior), F.lit(prior_factor)).otherwise(current)
    return g * factor


def round_estimate(c, digits: int = 1) -> Column:
    """Display rounding of the reports: to 9 places, then ties to even."""
    return F.bround(F.round(_col(c), 9), digits)
