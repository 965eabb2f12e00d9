"""Data-quality rules.

The `check_*` expressions validate data on load. They return the failure reason or null, and accept NaN because
it is neither below nor above a range. The `is_valid_*` expressions are stricter and decide which values
reports and models may use: null and NaN are not valid.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    rint,
    unix_micros,
    when,
)

from carbonmix.functions.clock import HOUR
from carbonmix.functions.expressions import all_of
from carbonmix.schemas import SHARE_COLUMNS

# Inclusive valid ranges for intensity (gCO2/kWh) and fuel share (percent), and the staleness threshold.
INTENSITY_RANGE = (0, 1000)
SHARE_RANGE = (0, 100)
STALE_AFTER_HOURS = 2


def check_intensity(column: str) -> Column:
    """Return the failure reason (`missing` or `range`), or null if the intensity passes."""
    return when(isnull(column), "missing").when(
        _is_out_of_range(column, INTENSITY_RANGE), "range"
    )


def check_fuel_share(column: str) -> Column:
    """Return `type` if the share is non-numeric, `range` if out of range, else null. The total is not checked."""
    return when(isnull(column), "type").when(
        _is_out_of_range(column, SHARE_RANGE), "range"
    )


def check_timestamp(column: str) -> Column:
    """Return `missing` or null. Old and future timestamps pass; age only triggers the `is_stale` warning."""
    return when(isnull(column), "missing")


def is_stale(measured_at: Column | str, seen_at: Column | str) -> Column:
    """Return whether the data was strictly more than two hours old at `seen_at`."""
    return unix_micros(seen_at) - unix_micros(measured_at) > STALE_AFTER_HOURS * HOUR


def is_valid_intensity(column: str) -> Column:
    return col(column).between(*INTENSITY_RANGE)


def is_valid_share(column: str) -> Column:
    return col(column).between(*SHARE_RANGE)


def is_valid_mix(columns: Iterable[str] = SHARE_COLUMNS) -> Column:
    return all_of(is_valid_share(column) for column in columns)


def valid_share_or_null(column: str) -> Column:
    """Return the share if it is valid, otherwise null so that aggregates skip it."""
    return when(is_valid_share(column), col(column))


def clamp(estimate: Column, bounds: tuple[int, int], rounded: bool = True) -> Column:
    """Clamp a model estimate to `bounds`. If `rounded`, round to three decimals to mask summation-order noise."""
    value = rint(estimate * 1000) / 1000 if rounded else estimate
    return least(greatest(value, lit(bounds[0])), lit(bounds[1]))


def _is_out_of_range(column: str, bounds: tuple[int, int]) -> Column:
    return ~(col(column).between(*bounds) | isnan(column))
