"""Linear bias correction for stored forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, regr_intercept, regr_slope

from carbonmix.functions.statistics import mae
from carbonmix.operators.accuracy import forecast_pairs
from carbonmix.operators.readings import get_latest_day_start
from carbonmix.sources.files import materialize

_CALIBRATION_KEY = ["model", "metric"]


def calibrate_forecasts(telemetry: DataFrame, predictions: DataFrame) -> DataFrame:
    """Fit a linear regression of actuals on forecasts per model and metric, and evaluate it on the latest day."""
    test_start = get_latest_day_start(telemetry)
    ts, target_ts = col("ts"), col("target_ts")
    train_pairs = forecast_pairs(
        telemetry.filter(ts < test_start), predictions.filter(target_ts < test_start)
    )
    test_pairs = forecast_pairs(
        telemetry.filter(ts >= test_start), predictions.filter(target_ts >= test_start)
    )

    coefficients = materialize(
        train_pairs.groupBy(*_CALIBRATION_KEY)
        .agg(
            count("*").alias("n_train"),
            regr_intercept("actual", "predicted").alias("intercept"),
            regr_slope("actual", "predicted").alias("slope"),
            (F.min("predicted") < F.max("predicted")).alias("has_spread"),
        )
        .filter("has_spread")
    )
    corrected_error = col("intercept") + col("slope") * col("predicted") - col("actual")
    # An inner join lets Spark broadcast the coefficients or split a skewed key; the union keeps fits with no test pairs.
    return (
        coefficients.join(test_pairs, _CALIBRATION_KEY)
        .unionByName(coefficients, allowMissingColumns=True)
        .groupBy(*_CALIBRATION_KEY)
        .agg(
            any_value("n_train").alias("n_train"),
            count("error").alias("n_test"),
            any_value("intercept").alias("intercept"),
            any_value("slope").alias("slope"),
            mae("error", "mae_before"),
            mae(corrected_error, "mae_after"),
        )
    )
