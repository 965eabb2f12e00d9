"""Reports on stored forecasts and their accuracy."""

from pyspark.sql import DataFrame, SparkSession

from carbonmix.jobs.bucketed_history import BucketedHistory, estimate_num_buckets
from carbonmix.models import calibration
from carbonmix.operators import accuracy
from carbonmix.sources import inputs
from carbonmix.sources.store import create_temp_store


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to each model's latest prior forecast."""
    return accuracy.actual_vs_predicted(*_load_tables(spark, data_dir))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, bias, MAE, RMSE and MAPE by model, metric and horizon."""
    return accuracy.forecast_errors(
        accuracy.forecast_pairs(*_load_tables(spark, data_dir))
    )


def bucketed_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """`actual_vs_predicted` from copies of both tables in buckets of bounded size, which join without a shuffle."""
    telemetry, predictions = _load_tables(spark, data_dir)
    history = BucketedHistory(
        create_temp_store(spark), estimate_num_buckets(telemetry, predictions)
    )
    history.add_readings(telemetry)
    history.add_forecasts(predictions)
    return history.actual_vs_predicted()


def approx_forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 80% uncertainty bands by model, metric and horizon."""
    return accuracy.compute_forecast_error_bands(
        accuracy.forecast_pairs(*_load_tables(spark, data_dir))
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each area's intensity models, most accurate first."""
    return accuracy.build_model_leaderboard(*_load_tables(spark, data_dir))


def worst_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 20 largest intensity errors."""
    return accuracy.find_largest_forecast_errors(*_load_tables(spark, data_dir))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored hours that triggered a forecast and those covered by one."""
    return accuracy.compute_forecast_coverage(*_load_tables(spark, data_dir))


def calibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration per model and metric, and evaluate the improvement on the latest day."""
    return calibration.calibrate_forecasts(*_load_tables(spark, data_dir))


def cleanest_forecast_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three-hour window with the lowest predicted intensity for each area and model."""
    return accuracy.find_lowest_intensity_window(inputs.predictions(spark, data_dir))


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return inputs.telemetry(spark, data_dir), inputs.predictions(spark, data_dir)
