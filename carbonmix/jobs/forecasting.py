"""Jobs that generate forecasts and write them to a predictions table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carbonmix.functions.clock import add_hours
from carbonmix.functions.series import attach_history
from carbonmix.models.contexts import (
    HORIZON_HOURS,
    build_contexts_at,
    build_latest_contexts,
    filter_hour_range,
    with_n_present,
)
from carbonmix.models.forecaster import Forecaster
from carbonmix.models.fuel_mix import (
    rescale_excess_shares,
    join_actual_mix,
    build_mix_contexts_at,
)
from carbonmix.operators.accuracy import filter_valid_forecasts
from carbonmix.operators.readings import get_valid_readings
from carbonmix.schemas import INTENSITY, SHARE_COLUMNS
from carbonmix.sources.files import scratch_space
from carbonmix.sources.parquet_table import ParquetTable
from carbonmix.sources.store import PredictionsTable
from carbonmix.sources.tables import WriteResult, get_distinct_days, shift_days

_FORECAST_KEY = ["area_id", "metric", "model", "origin_ts"]


def store_forecasts(forecasts: DataFrame, predictions: ParquetTable) -> WriteResult:
    """Append forecasts whose key is not in the table yet. Existing forecasts are never updated or extended."""
    with scratch_space(predictions.spark) as materialize:
        # Materialize first so that model inference runs only once.
        new_forecasts = materialize(forecasts)
        if predictions.days():
            candidates = predictions.read(
                shift_days(get_distinct_days(new_forecasts, "origin_ts"), (0, 1))
            )
            existing = candidates.filter(
                col("origin_ts") >= new_forecasts.agg(F.min("origin_ts")).scalar()
            )
            new_forecasts = new_forecasts.join(
                existing.select(*_FORECAST_KEY).distinct(), _FORECAST_KEY, "left_anti"
            )
        return predictions.append(new_forecasts)


def forecast_next_day(
    telemetry: DataFrame,
    forecaster: Forecaster,
    predictions: PredictionsTable,
    metrics: Sequence[str] = (INTENSITY,),
) -> WriteResult:
    """Forecast the metrics for the 24 hours after each area's latest valid reading."""
    contexts = build_latest_contexts(telemetry, forecaster.context_hours, metrics)
    return store_forecasts(forecaster.forecast(contexts, packed=True), predictions)


def forecast_from_past_origin(
    telemetry: DataFrame,
    forecaster: Forecaster,
    origin: Column,
    predictions: ParquetTable,
) -> DataFrame:
    """Forecast all 24 hours after a historical origin and return the stored forecasts joined to the actuals."""
    with scratch_space(telemetry.sparkSession) as materialize:
        contexts = materialize(
            build_contexts_at(telemetry, origin, forecaster.context_hours)
        )
        store_forecasts(forecaster.forecast_every_hour(contexts), predictions)
    horizon_telemetry = filter_hour_range(
        telemetry, add_hours(origin, 1), add_hours(origin, HORIZON_HOURS)
    )
    actuals = get_valid_readings(horizon_telemetry).withColumnsRenamed(
        {"hour_ts": "target_ts", INTENSITY: "actual"}
    )
    return (
        predictions.read()
        .filter(
            (col("origin_ts") == origin)
            & (col("model") == forecaster.name)
            & (col("metric") == INTENSITY)
        )
        .join(actuals, ["area_id", "target_ts"], "left")
        .select("area_id", "origin_ts", "horizon", "target_ts", "actual", "predicted")
    )


def forecast_mix_from_past_origin(
    telemetry: DataFrame,
    forecaster: Forecaster,
    origin: Column,
    predictions: ParquetTable,
) -> DataFrame:
    """Like `forecast_from_past_origin`, for the generation mix. The four shares are stored and Other is derived."""
    with scratch_space(telemetry.sparkSession) as materialize:
        contexts = materialize(
            build_mix_contexts_at(telemetry, origin, forecaster.context_hours)
        )
        store_forecasts(
            rescale_excess_shares(forecaster.forecast_every_hour(contexts)), predictions
        )
    stored = predictions.read().filter(
        (col("origin_ts") == origin) & (col("model") == forecaster.name)
    )
    return join_actual_mix(
        stored.filter(col("metric").isin(*SHARE_COLUMNS)), telemetry, origin
    )


def backfill_missed_forecasts(
    telemetry: DataFrame, forecaster: Forecaster, predictions: PredictionsTable
) -> WriteResult:
    """Backfill intensity forecasts for every valid reading that no model has yet used as an origin for one."""
    existing = (
        filter_valid_forecasts(predictions.read())
        .filter(col("metric") == INTENSITY)
        .select("area_id", "origin_ts")
    )
    with scratch_space(telemetry.sparkSession) as materialize:
        valid_readings = materialize(
            get_valid_readings(telemetry).select("area_id", "hour_ts", INTENSITY)
        )
        origins = valid_readings.select("area_id", col("hour_ts").alias("origin_ts"))
        missing = origins.join(existing.distinct(), existing.columns, "left_anti")
        contexts = with_n_present(
            attach_history(
                missing, valid_readings, forecaster.context_hours, history=INTENSITY
            )
        )
        return predictions.append(
            materialize(forecaster.forecast(contexts, packed=True))
        )
