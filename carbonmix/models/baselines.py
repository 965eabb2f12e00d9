"""Baseline forecasts that need no fitting and serve as the benchmark for all other models."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
)

from carbonmix.functions.clock import add_hours, floor_hour, hour_number
from carbonmix.functions.series import with_lookback_columns
from carbonmix.functions.statistics import bias, mae, rmse
from carbonmix.models.contexts import HORIZON_HOURS, filter_lookback_window
from carbonmix.models.forecaster import MultiHorizonForecaster, to_predictions
from carbonmix.operators.readings import unpivot_metrics, readings, get_valid_readings
from carbonmix.schemas import HOUR_KEY, INTENSITY, METRICS, PACKED_FORECASTS
from carbonmix.sources.files import materialize

DAY_AHEAD_MODEL = "day_ahead"


class SeasonalNaive(MultiHorizonForecaster):
    """Repeats the last 24 hours of history. Hours missing from that period get no forecast."""

    name = "seasonal_naive"
    context_hours = 24
    keeps_to_range = False

    def predict_day(self, contexts: DataFrame) -> DataFrame:
        return contexts.withColumn(PACKED_FORECASTS, F.slice("history", -24, 24))


def repeat_last_day(telemetry: DataFrame) -> DataFrame:
    """Return seasonal-naive forecasts of all five metrics, using each area's latest reading as the origin."""
    origins = materialize(
        telemetry.groupBy("area_id").agg(floor_hour(F.max("ts")).alias("origin_ts"))
    )
    horizon = (hour_number("hour_ts") + 24 - hour_number("origin_ts")).cast("int")
    last_day = readings(
        filter_lookback_window(telemetry, origins, 24), [*METRICS, "origin_ts"]
    ).withColumn("horizon", horizon)
    forecasts = unpivot_metrics(
        last_day, ["area_id", "origin_ts", "horizon"], "predicted"
    )
    return to_predictions(forecasts.filter(isnotnull("predicted")), SeasonalNaive.name)


def build_day_ahead_forecasts(series: DataFrame, targets: DataFrame) -> DataFrame:
    """Forecast each target hour as the intensity observed 24 hours earlier."""
    lagged = series.filter(isnotnull(INTENSITY)).select(
        "area_id",
        lit(INTENSITY).alias("metric"),
        col("hour_ts").alias("origin_ts"),
        add_hours("hour_ts", 24).alias("hour_ts"),
        lit(24).alias("horizon"),
        col(INTENSITY).alias("predicted"),
    )
    return to_predictions(lagged.join(targets, HOUR_KEY, "left_semi"), DAY_AHEAD_MODEL)


def backtest_baselines(telemetry: DataFrame) -> DataFrame:
    """Compute error metrics by horizon for the persistence and seasonal-naive baselines, with every hour as an origin."""

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        origin = struct(hour_number("hour_ts").alias("hour"), INTENSITY)
        return {
            "origins": collect_list(origin).over(
                window.rangeBetween(-HORIZON_HOURS, -1)
            ),
            "yesterday": F.max(INTENSITY).over(window.rangeBetween(-24, -24)),
        }

    def score(model: str, prediction_col: str) -> Column:
        error = col(prediction_col) - col(INTENSITY)
        error_metrics = (
            count(error).alias("n_pairs"),
            bias(error),
            mae(error),
            rmse(error),
        )
        return struct(lit(model).alias("model"), *error_metrics)

    scores = array(
        score("persistence", f"origin.{INTENSITY}"),
        score(SeasonalNaive.name, "yesterday"),
    )
    return (
        with_lookback_columns(get_valid_readings(telemetry), 24, build_lookback_columns)
        .withColumn("origin", explode("origins"))
        .groupBy(
            (hour_number("hour_ts") - col("origin.hour")).cast("int").alias("horizon")
        )
        .agg(scores.alias("scores"))
        .select("horizon", inline("scores"))
        .filter(col("n_pairs") > 0)
        .select("model", "horizon", "n_pairs", "bias", "mae", "rmse")
    )
