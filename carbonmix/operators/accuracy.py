"""Evaluation of stored forecasts against actuals. Error is always defined as predicted minus actual."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    map_from_entries,
    max_by,
    row_number,
    struct,
    try_divide,
    try_element_at,
    when,
)

from carbonmix.functions.clock import add_hours, utc_day
from carbonmix.functions.numbers import is_finite
from carbonmix.functions.packing import pack_adjacent_rows
from carbonmix.functions.series import with_lookback_columns
from carbonmix.functions.statistics import approximate_quantiles, bias, mae, mape, rmse
from carbonmix.operators.readings import unpivot_metrics, readings, get_valid_readings
from carbonmix.schemas import HOUR_KEY, INTENSITY, METRICS

_TARGET_KEY = ["area_id", "metric", "model", "target_ts"]
_ERROR_GROUPS = ("model", "metric", "horizon")

# Round scores to this many decimals before ranking, so floating-point noise does not affect the order.
_RANKING_DECIMALS = 6


def filter_valid_forecasts(predictions: DataFrame) -> DataFrame:
    """Keep predictions with a finite value and an origin before their target time."""
    return predictions.filter(
        is_finite("predicted") & (col("origin_ts") < col("target_ts"))
    )


def deduplicate_forecasts(predictions: DataFrame) -> DataFrame:
    """Return one valid forecast per target and origin, keeping the highest `prediction_id`."""
    latest_values = (
        max_by(column, "prediction_id").alias(column)
        for column in ("horizon", "predicted")
    )
    grouped = filter_valid_forecasts(predictions).groupBy(*_TARGET_KEY, "origin_ts")
    return grouped.agg(F.max("prediction_id").alias("prediction_id"), *latest_values)


def get_latest_forecasts(predictions: DataFrame) -> DataFrame:
    """Return the forecast with the latest origin for each target, regardless of arrival order."""
    latest = F.max(struct("origin_ts", "prediction_id", "horizon", "predicted")).alias(
        "latest"
    )
    return (
        filter_valid_forecasts(predictions)
        .groupBy(*_TARGET_KEY)
        .agg(latest)
        .select(*_TARGET_KEY, "latest.*")
    )


def forecast_pairs(
    telemetry: DataFrame, predictions: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Join forecasts from all origins to their finite `actual` values and compute the `error`."""
    actual = coalesce(
        *(when(col("metric") == metric, col(metric)) for metric in metrics)
    )
    return (
        _join_actuals(deduplicate_forecasts(predictions), readings(telemetry, metrics))
        .withColumn("actual", actual.cast("double"))
        .filter(is_finite("actual"))
        .withColumn("error", col("predicted") - col("actual"))
        .drop("id", *metrics)
    )


def actual_vs_predicted(
    telemetry: DataFrame, predictions: DataFrame, latest: bool = True
) -> DataFrame:
    """Left join each reading and metric to each model's latest forecast, or to all origins if `latest` is False.

    Readings without a forecast are kept with a null model.
    """
    return align_forecasts(
        unpivot_metrics(readings(telemetry), HOUR_KEY, "actual"), predictions, latest
    )


def align_forecasts(
    actuals: DataFrame, predictions: DataFrame, latest: bool = True
) -> DataFrame:
    """`actual_vs_predicted` for readings that are one `actual` per area, `hour_ts` and `metric` already."""
    forecasts = (
        get_latest_forecasts(predictions)
        if latest
        else deduplicate_forecasts(predictions)
    )
    return (
        actuals.join(
            forecasts.withColumnRenamed("target_ts", "hour_ts"),
            [*HOUR_KEY, "metric"],
            "left",
        )
        .select(
            *HOUR_KEY, "metric", "model", "actual", "origin_ts", "horizon", "predicted"
        )
        .withColumn("forecast_error", col("predicted") - col("actual"))
    )


def forecast_errors(pairs: DataFrame, by: Sequence[str] = _ERROR_GROUPS) -> DataFrame:
    """Compute the count, bias, MAE, RMSE and MAPE for each group of `forecast_pairs`."""
    return pairs.groupBy(*by).agg(
        count("*").alias("n_pairs"),
        bias("error"),
        mae("error"),
        rmse("error"),
        mape("error", "actual"),
    )


def compute_forecast_error_bands(
    pairs: DataFrame, by: Sequence[str] = _ERROR_GROUPS
) -> DataFrame:
    """Compute the approximate median error and 80% error band (p10 to p90) for each group of `forecast_pairs`."""
    quantiles = approximate_quantiles(
        "error", error_p10=0.1, error_p50=0.5, error_p90=0.9
    )
    return pairs.groupBy(*by).agg(count("*").alias("n_pairs"), *quantiles)


def compute_errors_by_area_and_horizon(
    telemetry: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Summarise intensity forecasts per area and horizon: count, origin range, mean and MAE against valid readings.

    Forecasts far outnumber readings, so both sides are packed by area and day before the join.
    """
    join_keys = ["area_id", "day"]
    value_columns = ("origin_ts", "target_ts", "horizon", "predicted")
    readings_by_day = get_valid_readings(telemetry).groupBy(
        "area_id", utc_day("hour_ts").alias("day")
    )
    actuals = readings_by_day.agg(
        map_from_entries(collect_list(struct("hour_ts", INTENSITY))).alias("actuals")
    )
    error = col("predicted") - try_element_at("actuals", col("target_ts"))
    return (
        pack_adjacent_rows(
            forecasts.select(
                "area_id", utc_day("target_ts").alias("day"), *value_columns
            ),
            join_keys,
        )
        .join(actuals, join_keys, "left")
        .select("area_id", "actuals", inline(arrays_zip(*value_columns)))
        .groupBy("area_id", "horizon")
        .agg(
            count("*").alias("n_forecasts"),
            F.min("origin_ts").alias("first_origin"),
            F.max("origin_ts").alias("last_origin"),
            avg("predicted").alias("mean_predicted"),
            count(error).alias("n_pairs"),
            mae(error),
        )
    )


def build_model_leaderboard(telemetry: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rank each area's intensity models by MAE. Positive `skill` beats the 24-hour seasonal naive baseline."""

    def build_naive_forecast(window: WindowSpec) -> dict[str, Column]:
        return {"yesterday": F.max(INTENSITY).over(window.rangeBetween(-24, -24))}

    actuals = with_lookback_columns(
        get_valid_readings(telemetry), 24, build_naive_forecast
    ).filter(isnotnull("yesterday"))
    rank_window = Window.partitionBy("area_id").orderBy(
        F.round("mae", _RANKING_DECIMALS), "model"
    )
    return (
        _join_actuals(_get_intensity_forecasts(predictions), actuals)
        .groupBy("area_id", "model")
        .agg(
            count("*").alias("n_pairs"),
            mae(col("predicted") - col(INTENSITY)),
            mae(col("yesterday") - col(INTENSITY), "naive_mae"),
        )
        .withColumns(
            {
                "skill": 1 - try_divide("mae", "naive_mae"),
                "place": row_number().over(rank_window),
            }
        )
    )


def find_largest_forecast_errors(
    telemetry: DataFrame, predictions: DataFrame, per_model: int = 20
) -> DataFrame:
    """Return each model's largest absolute intensity errors. Each task keeps only its top N before the shuffle."""
    rank_window = Window.partitionBy("model").orderBy(
        F.round("abs_error", _RANKING_DECIMALS).desc(), "prediction_id"
    )
    actuals = get_valid_readings(telemetry).withColumnRenamed(INTENSITY, "actual")
    return (
        _join_actuals(_get_intensity_forecasts(predictions), actuals)
        .withColumn("abs_error", F.abs(col("predicted") - col("actual")))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= per_model)
        .select(
            "model",
            "place",
            "prediction_id",
            "area_id",
            "origin_ts",
            "target_ts",
            "predicted",
            "actual",
            "abs_error",
        )
    )


def compute_forecast_coverage(
    telemetry: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Count the stored hours per area and day, and how many were a forecast origin or a forecast target."""
    forecast_flags = (
        filter_valid_forecasts(predictions)
        .unpivot("area_id", ["origin_ts", "target_ts"], "role", "hour_ts")
        .groupBy(*HOUR_KEY)
        .agg(
            bool_or(col("role") == "origin_ts").alias("is_origin"),
            bool_or(col("role") == "target_ts").alias("is_target"),
        )
    )
    return (
        readings(telemetry)
        .join(forecast_flags, HOUR_KEY, "left")
        .groupBy("area_id", utc_day("hour_ts").alias("utc_day"))
        .agg(
            count("*").alias("n_hours"),
            count_if("is_origin").alias("n_triggered"),
            count_if("is_target").alias("n_covered"),
        )
    )


def find_lowest_intensity_window(predictions: DataFrame, hours: int = 3) -> DataFrame:
    """Find the consecutive hours with the lowest mean intensity in the latest forecast of each area and model."""
    forecast_key = ["area_id", "model", "origin_ts"]
    intensity_df = filter_valid_forecasts(predictions).filter(
        col("metric") == INTENSITY
    )
    latest_origins = intensity_df.groupBy("area_id", "model").agg(
        F.max("origin_ts").alias("origin_ts")
    )
    window_starts = array(*(add_hours("target_ts", -offset) for offset in range(hours)))
    sort_key = struct(
        F.round("mean_predicted", _RANKING_DECIMALS), "window_start", "mean_predicted"
    )
    return (
        deduplicate_forecasts(
            intensity_df.join(latest_origins, forecast_key, "left_semi")
        )
        .withColumn("window_start", explode(window_starts))
        .groupBy(*forecast_key, "window_start")
        .agg(count("*").alias("n_hours"), avg("predicted").alias("mean_predicted"))
        .filter(col("n_hours") == hours)
        .groupBy(*forecast_key)
        .agg(F.min(sort_key).alias("best"))
        .select(*forecast_key, "best.window_start", "best.mean_predicted")
    )


def _get_intensity_forecasts(predictions: DataFrame) -> DataFrame:
    return deduplicate_forecasts(predictions.filter(col("metric") == INTENSITY))


def _join_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join forecasts to actuals on area and target hour.

    Both sides must be deduplicated, so each join key has one reading and one forecast per model, metric and origin.
    """
    return forecasts.join(
        actuals.withColumnRenamed("hour_ts", "target_ts"), ["area_id", "target_ts"]
    )
