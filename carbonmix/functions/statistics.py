"""Aggregate expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, get, percentile_approx, sqrt, try_divide

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approximate_quantiles(column: str, **fractions: float) -> list[Column]:
    """Return one named quantile column per fraction, from a single mergeable sketch and without interpolation."""
    quantiles = percentile_approx(column, list(fractions.values()), _QUANTILE_ACCURACY)
    return [get(quantiles, index).alias(name) for index, name in enumerate(fractions)]


def bias(error: Column | str) -> Column:
    """Return the mean error."""
    return avg(error).alias("bias")


def mae(error: Column | str, name: str = "mae") -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(error)).alias(name)


def rmse(error: Column | str) -> Column:
    """Return the root mean squared error."""
    return sqrt(avg(F.pow(error, 2))).alias("rmse")


def mape(error: Column | str, actual: Column | str) -> Column:
    """Return the mean absolute percentage error, skipping rows whose actual value is zero."""
    return (100 * avg(F.abs(try_divide(error, actual)))).alias("mape")
