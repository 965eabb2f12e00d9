"""A global intensity forecaster for all areas, trained with Spark ML.

The baseline is the area's mean for that hour of day over the past week, plus its latest deviation from that
seasonal mean, decaying with the horizon. A ridge regression predicts the baseline's residual. All features are
relative to the area's own level, so areas with different levels can share one model.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from carbonmix.functions.clock import add_hours, hour_number
from carbonmix.functions.series import attach_history
from carbonmix.models.contexts import CONTEXT_HOURS, HORIZON_HOURS, with_n_present
from carbonmix.models.forecaster import Forecaster
from carbonmix.operators.readings import get_valid_readings
from carbonmix.schemas import INTENSITY
from carbonmix.sources.files import scratch_space

_BASELINE_EXPR = "usual + latest * (1 - horizon / 48)"
_FEATURES = (
    "usual - level",
    "latest",
    "latest * horizon / 24",
    "recent",
    "recent * horizon / 24",
    f"coalesce(departures[{CONTEXT_HOURS - 25} + horizon], recent)",
)

# Square root of the ridge penalty, in gCO2/kWh, equivalent to about 200 area-days of history. Weather is
# correlated across areas, so a model trained on only a few days would mostly overfit to those days.
_RIDGE_PENALTY = 2000.0


class GlobalForecaster(Forecaster):
    """A trained global model. Create one with `train` or `load`."""

    name = "global_linear"
    min_present = 24

    def __init__(self, regression: LinearRegressionModel):
        self._regression = regression

    @classmethod
    def train(cls, telemetry: DataFrame, last_hour: Column) -> "GlobalForecaster":
        """Train on the valid readings of all areas up to and including `last_hour`."""
        spark = telemetry.sparkSession
        regression = LinearRegression(
            solver="normal", fitIntercept=False, predictionCol="correction"
        )
        with scratch_space(spark) as materialize:
            contexts = materialize(_build_training_contexts(telemetry, last_hour))
            # Filtering on the label would push the predicate below the features and recompute them many times.
            actual = element_at("actuals", col("horizon"))
            training_df = (
                _with_features(contexts.filter(col("n_present") >= cls.min_present))
                .filter(isnotnull(actual))
                .withColumn("label", actual - expr(_BASELINE_EXPR))
            )
            return cls(
                regression.fit(
                    _build_ridge_penalty_rows(spark).union(
                        training_df.select("features", "label")
                    )
                )
            )

    @classmethod
    def load(cls, path: str) -> "GlobalForecaster":
        return cls(LinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        self._regression.save(path)

    def predict(self, contexts: DataFrame) -> DataFrame:
        scored_df = self._regression.transform(_with_features(contexts))
        return scored_df.withColumn(
            "predicted", expr(_BASELINE_EXPR) + col("correction")
        )


def _build_training_contexts(telemetry: DataFrame, last_hour: Column) -> DataFrame:
    """Build contexts and their subsequent `actuals` at a 24-hour stride, so each reading is a target once."""
    valid_df = get_valid_readings(telemetry.filter(col("ts") < add_hours(last_hour, 1)))
    hours_to_end = pmod(hour_number(last_hour) - hour_number("hour_ts"), HORIZON_HOURS)
    window_ends = valid_df.select(
        "area_id", add_hours("hour_ts", hours_to_end).alias("origin_ts")
    ).distinct()
    contexts = attach_history(
        window_ends, valid_df, CONTEXT_HOURS + HORIZON_HOURS, values=INTENSITY
    ).select(
        F.slice("values", 1, CONTEXT_HOURS).alias("history"),
        F.slice("values", -HORIZON_HOURS, HORIZON_HOURS).alias("actuals"),
    )
    return with_n_present(contexts)


def _build_ridge_penalty_rows(spark: SparkSession) -> DataFrame:
    """Encode the ridge penalty as one synthetic training row per feature.

    Unlike `regParam`, its effect shrinks as history grows, and the fit works even with no history.
    """
    features = array(
        *(
            when(col("id") == index, _RIDGE_PENALTY).otherwise(0.0)
            for index in range(len(_FEATURES))
        )
    )
    rows = spark.range(len(_FEATURES), numPartitions=1)
    return rows.select(
        array_to_vector(features).alias("features"), lit(0.0).alias("label")
    )


def _with_features(contexts: DataFrame) -> DataFrame:
    """Return one row per context and `horizon`, with the `features` vector and the baseline terms."""

    def compute_seasonal_mean(hour: Column) -> Column:
        same_hour_values = array(
            *(
                get("history", hour + day_offset)
                for day_offset in range(0, CONTEXT_HOURS, 24)
            )
        )
        return coalesce(_array_mean(array_compact(same_hour_values)), "level")

    return (
        contexts.withColumn("level", _array_mean(array_compact("history")))
        .withColumn(
            "pattern", transform(sequence(lit(0), lit(23)), compute_seasonal_mean)
        )
        .withColumn(
            "departures",
            transform("history", lambda value, i: value - get("pattern", i % 24)),
        )
        .withColumn("last_day", F.slice(array_compact("departures"), -24, 24))
        .withColumn("recent", _array_mean(col("last_day")))
        .withColumn("latest", get(sort_array(F.slice("last_day", -3, 3)), 1))
        .withColumn("horizon", explode(sequence(lit(1), lit(HORIZON_HOURS))))
        .withColumn("usual", element_at("pattern", col("horizon")))
        .withColumn("features", array_to_vector(array(*map(expr, _FEATURES))))
    )


def _array_mean(values: Column) -> Column:
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))
