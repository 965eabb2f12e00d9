"""Forecasting and modeling plans based on the stored telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carbonmix.functions.checks import is_valid_mix
from carbonmix.jobs import forecasting
from carbonmix.jobs.forecasting import (
    forecast_from_past_origin,
    forecast_next_day,
    store_forecasts,
)
from carbonmix.models import baselines, contexts, fuel_effects, mix_clusters, smoothing
from carbonmix.models.daily_pattern import create_daily_pattern_forecaster
from carbonmix.models.forecaster import Forecaster
from carbonmix.models.global_model import GlobalForecaster
from carbonmix.models.pretrained import load_latest_forecaster
from carbonmix.operators.accuracy import compute_errors_by_area_and_horizon
from carbonmix.schemas import METRICS
from carbonmix.sources import inputs
from carbonmix.sources.store import create_temp_store


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's intensity and fuel shares by repeating its last day, and return the stored forecasts."""
    predictions = create_temp_store(spark).predictions
    store_forecasts(
        baselines.repeat_last_day(inputs.telemetry(spark, data_dir)), predictions
    )
    return predictions.read().drop("prediction_id", "utc_day")


def forecast(
    spark: SparkSession, data_dir: str, forecaster: Forecaster | None = None
) -> DataFrame:
    """Forecast all five metrics for each area's next 24 hours. Defaults to the daily-pattern model."""
    predictions = create_temp_store(spark).predictions
    forecaster = forecaster or create_daily_pattern_forecaster()
    forecast_next_day(
        inputs.telemetry(spark, data_dir), forecaster, predictions, METRICS
    )
    return predictions.read().drop("prediction_id", "utc_day")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline models and report their errors by horizon."""
    return baselines.backtest_baselines(inputs.telemetry(spark, data_dir))


def forecast_context_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-week context window used as model input for each area and day."""
    return contexts.build_daily_contexts(inputs.telemetry(spark, data_dir))


def forecast_fitted_per_area(
    spark: SparkSession, data_dir: str, forecaster: Forecaster | None = None
) -> DataFrame:
    """Forecast the held-out last day from each area's preceding week. Defaults to the daily-pattern model."""
    telemetry = inputs.telemetry(spark, data_dir)
    forecaster = forecaster or create_daily_pattern_forecaster()
    origin = contexts.get_holdout_origin(telemetry)
    return forecast_from_past_origin(
        telemetry, forecaster, origin, create_temp_store(spark).predictions
    )


def forecast_global_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model for all areas, then reload it to forecast the held-out last day."""
    telemetry = inputs.telemetry(spark, data_dir)
    store = create_temp_store(spark)
    origin = contexts.get_holdout_origin(telemetry)
    model_path = f"{store.root}/global_model"
    GlobalForecaster.train(telemetry, last_hour=origin).save(model_path)
    return forecast_from_past_origin(
        telemetry, GlobalForecaster.load(model_path), origin, store.predictions
    )


def forecast_pretrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's next 24 hours of intensity with the latest released model; return the stored forecasts."""
    predictions = create_temp_store(spark).predictions
    if forecaster := load_latest_forecaster(inputs.forecast_models(spark, data_dir)):
        forecast_next_day(inputs.telemetry(spark, data_dir), forecaster, predictions)
    return predictions.read().drop("prediction_id", "utc_day")


def backfill_missed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill forecasts that readings failed to trigger into a copy of the predictions, and return their errors."""
    telemetry = inputs.telemetry(spark, data_dir)
    predictions = create_temp_store(spark).predictions
    predictions.append(inputs.predictions(spark, data_dir))
    new_ids = range(0)
    if forecaster := load_latest_forecaster(inputs.forecast_models(spark, data_dir)):
        new_ids = forecasting.backfill_missed_forecasts(
            telemetry, forecaster, predictions
        ).new_ids
    backfilled = predictions.read().filter(
        col("prediction_id").between(new_ids.start, new_ids.stop - 1)
    )
    return compute_errors_by_area_and_horizon(telemetry, backfilled)


def forecast_fuel_mix(
    spark: SparkSession, data_dir: str, forecaster: Forecaster | None = None
) -> DataFrame:
    """Forecast the held-out last day's fuel mix, with shares summing to 100. Defaults to the daily-pattern model."""
    telemetry = inputs.telemetry(spark, data_dir)
    forecaster = forecaster or create_daily_pattern_forecaster()
    origin = contexts.get_holdout_origin(telemetry, is_valid_mix())
    return forecasting.forecast_mix_from_past_origin(
        telemetry, forecaster, origin, create_temp_store(spark).predictions
    )


def tune_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best smoothing factor for each area and forecast the next 24 hours."""
    return smoothing.tune_exponential_smoothing(inputs.telemetry(spark, data_dir))


def robust_fuel_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in intensity per percentage point of each fuel's share."""
    return fuel_effects.compute_robust_fuel_effects(inputs.telemetry(spark, data_dir))


def estimate_intensity_from_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate intensity from the fuel mix for hours without a valid intensity and for the held-out last day."""
    return fuel_effects.estimate_intensity_from_mix(inputs.telemetry(spark, data_dir))


def cluster_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group area-days into four clusters by generation mix, ordered by increasing gas share."""
    return mix_clusters.cluster_daily_mix(inputs.telemetry(spark, data_dir))
